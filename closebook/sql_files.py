"""Reference SQL queries that define the jobs' expected results.

Most jobs have a ``.sql`` file of the same name next to them. It expresses the result in DuckDB's
dialect, without regard for scalability, and the tests compare the job's output against it. A
``${name}`` placeholder in such a file expands to another file's query as a subquery.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of all SQL files in the package and ``extra_dirs``, keyed by file stem."""
    search_dirs = (PACKAGE_DIR, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load the query for ``name``, recursively expanding the queries it references."""
    template = find_sql_files(*extra_dirs)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1], *extra_dirs)})", template
    )
