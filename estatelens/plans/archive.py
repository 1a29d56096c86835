"""An archive of every landed run of both feeds.

Each ingest replaces its feed's raw table, so past runs live on only in their
dated chunk files. The archive loads these files into one table with a
partition per feed and run. Loading a run replaces its partition and no other,
whatever order runs are loaded in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.runs import run_date
from estatelens.schemas import SCRAPED_COLUMNS, SCRAPED_SCHEMA
from estatelens.sinks.partitions import create_partitioned_table, replace_partitions
from estatelens.sources.loaders import QUOTED_CSV_OPTIONS

ARCHIVE_KEYS = ("listing_type", "run_date")
ARCHIVE_SCHEMA = T.StructType([T.StructField("listing_type", T.StringType()), T.StructField("run_date", T.DateType()),
                               T.StructField("source_file", T.StringType()), *SCRAPED_SCHEMA.fields])


def landed_runs(spark: SparkSession, folder: str) -> list[dt.date]:
    """The run dates named by the chunk files in a folder, oldest first. Only file names are read."""
    names = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("name"))
    days = names.select(run_date(F.col("name")).alias("day")).filter("day is not null").distinct()
    return sorted(row["day"] for row in days.collect())


def archive_runs(spark: SparkSession, folders: Mapping[str, str], table: str,
                 days: Collection[dt.date] | None = None) -> DataFrame:
    """Load runs from each feed's folder of chunk files into the archive; returns the whole archive.

    By default all runs found are loaded. Files without a run date in their
    name are left out. A row with more or fewer fields than declared fails
    the load before any partition has changed.
    """
    create_partitioned_table(spark, table, ARCHIVE_SCHEMA, ARCHIVE_KEYS)
    rows, runs = None, []
    for feed, folder in folders.items():
        found = [day for day in landed_runs(spark, folder) if days is None or day in days]
        if not found:
            continue
        runs += [(feed, day) for day in found]
        files = spark.read.schema(SCRAPED_SCHEMA).options(**QUOTED_CSV_OPTIONS).csv(
            [f"{folder.rstrip('/')}/*_listings{day:%Y%m%d}*" for day in found])
        landed = files.withColumn("source_file", F.col("_metadata.file_name")).select(
            F.lit(feed).alias("listing_type"), run_date(F.col("source_file")).alias("run_date"), "source_file",
            *SCRAPED_COLUMNS)
        rows = landed if rows is None else rows.unionByName(landed)
    if runs:
        replace_partitions(rows, table, ARCHIVE_KEYS, runs)
    return spark.table(table).select(*ARCHIVE_SCHEMA.names)
