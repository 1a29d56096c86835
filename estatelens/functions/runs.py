"""The run a landed row belongs to, read from its chunk file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chunk files are named {category}_listings{yyyymmdd}_{a}_{b}.csv.
_RUN_STAMP = r"_listings([0-9]{8})"


def run_stamp(source_file: Column) -> Column:
    """The ``yyyymmdd`` that follows ``_listings`` in a chunk file name, or NULL."""
    return F.nullif(F.regexp_extract(source_file, _RUN_STAMP, 1), F.lit(""))


def run_date(source_file: Column) -> Column:
    """The run date named by a chunk file, or NULL when the name has none."""
    return F.try_to_date(run_stamp(source_file), "yyyyMMdd")


def run_stamp_of(date: Column) -> Column:
    """A run date as the ``yyyymmdd`` stamp used in file names."""
    return F.date_format(date, "yyyyMMdd")
