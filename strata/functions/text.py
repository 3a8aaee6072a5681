"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(col_of(c))


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL, so that it never joins or counts as a value."""
    return F.nullif(col_of(c), F.lit(""))


def strip_prefix_once(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive); an empty result is NULL."""
    c = col_of(c)
    stripped = F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
    return blank_to_null(stripped)


def remove_all(c: Column | str, text: str) -> Column:
    """Remove every occurrence of ``text``; an empty result is NULL."""
    return blank_to_null(F.replace(col_of(c), F.lit(text), F.lit("")))


def differs_from_trim(c: Column | str) -> Column:
    """TRUE when the value has leading or trailing spaces (all-space values included)."""
    c = col_of(c)
    return c != F.trim(c)
