"""String expressions. Only U+0020 counts as a space; tabs and non-breaking spaces do not."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or all spaces; null for null input."""
    return F.trim(text) == ""


def trimmed_or_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def first_non_null(*columns: Column | str) -> Column:
    """Return the first non-null value. Blank strings are not null, so they are not skipped."""
    return F.coalesce(*columns)


def digit_pattern(text: Column | str) -> Column:
    """Replace each run of digits with a single 9, so '2020Q1' and '1999Q4' share a pattern."""
    return F.regexp_replace(text, "[0-9]+", "9")
