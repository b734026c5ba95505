"""Predicates on identifier text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space property, as Java regular expressions know it.
_EDGE_WHITESPACE = r"^\p{IsWhite_Space}|\p{IsWhite_Space}$"
_WHITESPACE_AROUND = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def is_blank(value: Column) -> Column:
    """Null, or empty once spaces (not tabs) are trimmed from both ends."""
    return F.coalesce(F.length(F.trim(value)) == 0, F.lit(True))


def has_edge_whitespace(value: Column) -> Column:
    """Empty, or starting or ending with a Unicode white-space character."""
    return (value == F.lit("")) | value.rlike(_EDGE_WHITESPACE)


def folded_key(value: Column) -> Column:
    """The key without Unicode white space at either end, in lower case."""
    return F.lower(F.regexp_replace(value, _WHITESPACE_AROUND, ""))
