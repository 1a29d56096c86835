"""String expressions shared by extraction and staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space with Unicode classes: spaces, tabs, line breaks and
# no-break spaces, which plain ``trim`` leaves in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def collapse_space(col: Column) -> Column:
    """Strip the edges and turn every inner run of white space into one space."""
    return F.regexp_replace(strip_space(col), _INNER_SPACE, " ")


def empty_to_null(col: Column) -> Column:
    """An empty string becomes NULL, as an empty CSV field loads."""
    return F.nullif(col, F.lit(""))


def name_stem(col: Column) -> Column:
    """A file name up to its first dot, or all of it when it has none."""
    return F.substring_index(col, ".", 1)
