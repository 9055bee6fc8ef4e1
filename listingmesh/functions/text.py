"""Text expressions: matching keys, search patterns and display values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of a matching key: Unicode white space (the (?U) flag makes
# \s Unicode-aware in Java regex) plus the information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"
_ANY_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]|[\s\x{1C}-\x{1F}]$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode-aware; inner spaces stay."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def has_edge_space(text: Column) -> Column:
    return text.rlike(_ANY_EDGE_SPACE)


def match_key(text: Column) -> Column:
    """Lower-cased (Unicode) and stripped copy of a value, used for matching only."""
    return F.lower(strip_space(text))


def contains_pattern(search: Column) -> Column:
    """ILIKE pattern for 'value contains search': % and _ stay wildcards, a backslash is literal."""
    return F.concat(F.lit("%"), F.replace(search, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def contains_text(value: Column, search: Column) -> Column:
    """Case-insensitive containment with the value's NULL read as ''. Never executes the text."""
    return F.ilike(F.coalesce(value, F.lit("")), contains_pattern(search))


def contains_literal_pattern(search: str) -> str:
    return "%" + search.replace("\\", "\\\\") + "%"
