"""A stored table of current listings, merged run by run, resumable after a stop.

The table is cut into buckets by URL, one partition each, and a run rewrites
only the buckets that its listings fall into. Picking the newest observation
twice gives the same as picking it once, so a run that stopped half-way is
simply merged again. Runs that are merged completely are listed in a second
table and skipped from then on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.runs import run_stamp
from estatelens.operators.history import CURRENT_COLUMNS, latest_per_url, merge_current, tagged, url_bucket
from estatelens.plans.io import _fresh_database
from estatelens.session import fresh_dir
from estatelens.sinks.partitions import create_partitioned_table, replace_partitions
from estatelens.sinks.tables import append_table, create_table_if_absent
from estatelens.tables import read_raw

# Choose about one bucket for every 100 MB of current listings. A table keeps the number it was made with.
BUCKETS = 8
CURRENT_SCHEMA = T.StructType([T.StructField(c, T.TimestampType() if c.endswith("scraped_at") else T.StringType())
                               for c in CURRENT_COLUMNS] + [T.StructField("bucket", T.StringType())])
_NO_RUN = "00000000"
# What one task merges at most, on average: bytes of stored listings, and rows of the run.
PART_BYTES = 8 << 20
PART_ROWS = 100_000


class CurrentListings:
    """The newest observation of every listing URL, in the catalog table ``table``."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = BUCKETS) -> None:
        self.spark, self.table, self.buckets = spark, table, buckets
        create_partitioned_table(spark, table, CURRENT_SCHEMA, ["bucket"])
        create_table_if_absent(spark, f"{table}_runs", T.StructType([T.StructField("stamp", T.StringType())]))

    def applied(self) -> list[str]:
        """The stamps of all merged runs, oldest first."""
        return sorted({r["stamp"] for r in self.spark.table(f"{self.table}_runs").collect()})

    def current(self) -> DataFrame:
        return self.spark.table(self.table).select(*CURRENT_COLUMNS)

    def _slices(self, held: DataFrame, incoming_rows: int, touched: int) -> int:
        """Into how many tasks a merge cuts each of the ``touched`` buckets, by what they hold and what comes in."""
        held_bytes = int(str(held._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        return max(1, math.ceil(held_bytes / PART_BYTES / touched), math.ceil(incoming_rows / PART_ROWS / touched))

    def merge(self, incoming: DataFrame) -> None:
        """Merge observations (one row per URL) into the buckets that they fall into."""
        counts = incoming.groupBy(url_bucket(self.buckets).alias("bucket")).count().collect()
        touched = sorted(r["bucket"] for r in counts)
        if touched:
            held = self.spark.table(self.table).filter(F.col("bucket").isin(touched))
            slices = self._slices(held, sum(r["count"] for r in counts), len(touched))
            replace_partitions(merge_current(held, incoming, self.buckets, slices), self.table, ["bucket"],
                               [(bucket,) for bucket in touched], gathered=True)

    def apply_all(self, rows: DataFrame) -> DataFrame:
        """Merge every run of ``rows`` not yet applied, oldest first; returns the current table.

        ``rows`` is read once: each waiting run's newest observations are stored before the first merge.
        """
        stamped = rows.withColumn("stamp", F.coalesce(run_stamp(F.col("source_file")), F.lit(_NO_RUN)))
        waiting = stamped.filter(~F.col("stamp").isin(self.applied()))
        folder = f"{fresh_dir(self.spark, 'waiting-runs')}/rows"
        newest = latest_per_url(waiting, "stamp")
        # Runs without any listing URL leave no rows but count as applied, so their stamps are kept apart.
        stamps = sorted(r[0] for r in waiting.select("stamp").distinct().collect())
        newest.write.partitionBy("stamp").parquet(folder)
        landed = self.spark.read.schema(T.StructType([*CURRENT_SCHEMA.fields[:-1], T.StructField("stamp", T.StringType())])
                                        ).parquet(folder)
        for stamp in stamps:
            self.merge(landed.filter(F.col("stamp") == stamp).drop("stamp"))
            append_table(self.spark.createDataFrame([(stamp,)], "stamp string").coalesce(1), f"{self.table}_runs")
        return self.current()


def current_listings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings per URL after merging every landed run, oldest first, into a stored table."""
    rows = tagged(read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale"))
    return CurrentListings(spark, f"{_fresh_database(spark, 'current')}.current_listings").apply_all(rows)
