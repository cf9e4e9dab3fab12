"""Entry point for ``python -m closebook`` and for ``spark-submit``."""

from closebook.cli import main

if __name__ == "__main__":
    main()
