"""The history of every listing as dated versions, kept in a stored table.

A version starts at the run that first shows new values and ends where the
listing's next version starts. The table therefore stores only starts, in one
partition per run: opening a version closes the one before without touching
its row, an unchanged listing costs nothing, and the partitions say which runs
have been applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.history import observation_order, tagged
from estatelens.plans.io import _fresh_database
from estatelens.schemas import SCRAPED_COLUMNS, SCRAPED_SCHEMA
from estatelens.sinks.partitions import create_partitioned_table, partition_values, replace_partitions
from estatelens.tables import read_raw

LISTING = ("listing_type", "listing_url")
VERSION_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in LISTING], T.StructField("version", T.IntegerType()),
                               *SCRAPED_SCHEMA.fields, T.StructField("valid_from", T.DateType())])


def opened_versions(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The versions that the runs in ``rows`` open, given the ``known`` versions of earlier runs.

    Of a listing's rows in one run, the latest counts; ties go to the greatest
    chunk file, then to the greatest values.
    """
    values = F.struct(*SCRAPED_COLUMNS)
    seen = rows.filter(F.col("listing_url").isNotNull()).groupBy(*LISTING, "run_date").agg(
        F.max(observation_order("scraped_at", "source_file", *SCRAPED_COLUMNS)).alias("last")).select(
        *LISTING, "run_date", F.struct(*[F.col(f"last.{c}").alias(c) for c in SCRAPED_COLUMNS]).alias("now"))
    latest = known.groupBy(*LISTING).agg(F.max("version").alias("held"), F.max_by(values, "version").alias("then"))
    runs = Window.partitionBy(*LISTING).orderBy("run_date")
    compared = seen.join(latest, list(LISTING), "left").withColumn("then", F.coalesce(F.lag("now").over(runs), "then"))
    changed = compared.withColumn("opens", F.col("then").isNull() | ~F.col("then").eqNullSafe(F.col("now")))
    number = F.coalesce("held", F.lit(0)) + F.sum(F.col("opens").cast("int")).over(runs)
    return changed.withColumn("version", number.cast("int")).filter("opens").select(
        *LISTING, "version", "now.*", F.col("run_date").alias("valid_from"))


def apply_runs(rows: DataFrame, table: str) -> DataFrame:
    """Bring the table of versions up to date with all runs of ``rows``; returns the history.

    ``rows`` holds landed rows with their listing_type and run_date; those
    without a run date are left out. Runs are applied in date order from the
    first one that the table lacks, so a stopped job goes on where it stopped,
    and a run that landed late is put in its place, if ``rows`` holds the
    later runs too. Applied runs are skipped.
    """
    spark = rows.sparkSession
    create_partitioned_table(spark, table, VERSION_SCHEMA, ["valid_from"])
    applied = {day for day, in partition_values(spark, table)}
    days = sorted(r["run_date"] for r in rows.select("run_date").filter("run_date is not null").distinct().collect())
    first = next((i for i, day in enumerate(days) if day.isoformat() not in applied), len(days))
    if waiting := days[first:]:
        if later := [day for day in applied if day > max(waiting).isoformat()]:
            raise ValueError(f"run {waiting[0]} came late: give the rows of the later runs too, up to {max(later)}")
        earlier = spark.table(table).filter(F.col("valid_from") < waiting[0])
        opened = opened_versions(rows.filter(F.col("run_date") >= waiting[0]), earlier)
        replace_partitions(opened, table, ["valid_from"], [(day,) for day in waiting])
    return read_history(spark, table)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version with valid_to, the start of the listing's next version; null for the last."""
    after = F.lead("valid_from").over(Window.partitionBy(*LISTING).orderBy("version"))
    return spark.table(table).select(*VERSION_SCHEMA.names, after.alias("valid_to"))


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """What every listing said in any past run, as dated versions built from all landed runs."""
    rows = tagged(read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale"))
    return apply_runs(rows, f"{_fresh_database(spark, 'listing_history')}.listing_versions")
