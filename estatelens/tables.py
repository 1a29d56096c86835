"""Reading the stored tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table with its declared schema when it has one.

    A declared schema skips footer inference and fixes column types even when
    files written by other tools disagree.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The landed raw listings of one feed (``rent`` or ``sale``)."""
    from estatelens.market import RAW_TABLE_OF_FEED

    return read_table(spark, folder, RAW_TABLE_OF_FEED[feed])
