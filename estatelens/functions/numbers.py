"""Reading numbers out of scraped text without ever failing a query.

A value is a number when it is fully an optional minus, ASCII digits and an
optional dot with digits. Anything else is reported rather than cast, so a bad
row is quarantined instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end; ``$`` would also match before a last line break.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
UNSIGNED_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Leading integer part of a number, used to read room counts.
_INTEGER_PART = r"^(-?[0-9]+)"


def is_number(col: Column) -> Column:
    return col.rlike(NUMBER_PATTERN)


def is_integer(col: Column) -> Column:
    return col.rlike(INTEGER_PATTERN)


def unsigned_number(text: Column) -> Column:
    """The text as a double if it is fully digits with an optional dot and digits, else NULL."""
    return F.when(text.rlike(UNSIGNED_PATTERN), text.cast("double"))


def area_text(col: Column) -> Column:
    """Area text as the staging step reads it: commas removed, cut at the first space."""
    return F.substring_index(F.translate(col, ",", ""), " ", 1)


def bad_number(text: Column) -> Column:
    """True when the text is present but not a number."""
    return text.isNotNull() & ~is_number(text)


def bad_count(text: Column) -> Column:
    """True when the text is present but not a number, or too large for bigint."""
    return text.isNotNull() & read_count(text).isNull()


def read_count(text: Column) -> Column:
    """A room count as bigint; NULL when absent or not a number.

    The integer part is taken, so a decimal count is truncated toward zero.
    """
    return F.when(is_number(text), F.regexp_extract(text, _INTEGER_PART, 1)).try_cast("bigint")


def read_double(text: Column) -> Column:
    """A number as double; NULL when absent or not a number."""
    return F.when(is_number(text), text).try_cast("double")
