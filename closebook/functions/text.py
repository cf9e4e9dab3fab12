"""String helpers for regex matching, value mapping, identifiers and paths."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.logic import case_when

# The characters allowed in an unquoted SQL identifier.
WORD_CHARACTER = "[A-Za-z0-9_$]"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex; ``rlike`` alone matches any substring."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def classify_by_pattern(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the name of the first pattern that matches the entire string, or null."""
    return case_when(
        (full_match(text, pattern), name) for name, pattern in patterns.items()
    )


def map_values(
    value: Column, mapping: Mapping[str, object], default: Column | None = None
) -> Column:
    """Look up a value in ``mapping``; unmapped values become ``default``, or null without one."""
    return case_when((value == old, new) for old, new in mapping.items()).otherwise(
        default
    )


def extract_int(text: Column, pattern: str) -> Column:
    """Extract the pattern's first capture group as an integer; null if there is no match."""
    return F.regexp_extract(text, pattern, 1).try_cast("int")


def whole_word_pattern(word: str) -> str:
    """Build a regex that matches ``word`` unless it is part of a longer identifier."""
    return f"(?<!{WORD_CHARACTER}){re.escape(word)}(?!{WORD_CHARACTER})"


def backticked(name: str) -> str:
    """Quote and escape a name as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def column_identifier(header: Column) -> Column:
    """Convert a sheet header to an uppercase column name, replacing spaces with underscores."""
    return F.translate(F.upper(header), " ", "_")


def table_identifier(name: Column) -> Column:
    """Replace every character except ASCII letters and digits with an underscore."""
    return F.regexp_replace(name, "[^A-Za-z0-9]", "_")


def site_identifier(site: Column) -> Column:
    """Normalize a construction site name.

    Drops hyphens, replaces dots and spaces with underscores, and transliterates uppercase Polish
    letters to ASCII.
    """
    underscored = F.translate(site, ". -", "__")
    return F.translate(
        F.replace(underscored, F.lit("__"), F.lit("_")), "ĄĆĘŁŃÓŚŹŻ", "ACELNOSZZ"
    )


def top_folder(path: Column) -> Column:
    """Return the path up to its first slash; null if it has no slash."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def base_name(path: Column) -> Column:
    """Return the path after its last slash."""
    return F.substring_index(path, "/", -1)


def stem(path: Column) -> Column:
    """Return the base name up to its first dot."""
    return F.substring_index(base_name(path), ".", 1)


def extension(path: Column) -> Column:
    """Return the base name after its last dot."""
    return F.substring_index(base_name(path), ".", -1)
