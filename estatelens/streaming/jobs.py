"""Structured Streaming jobs over landing folders of pages and listing rows.

Each job reads Parquet files as they land in a folder, keeps its progress and
state in a checkpoint folder, and stops when the files present at start are
consumed (``availableNow``), so a scheduler can run it like a batch job. A
stopped job resumes from its checkpoint with nothing lost or repeated:

* row-wise jobs write through Spark's file sink, whose commit log makes
  every batch appear exactly once;
* windows of event time are emitted once, when they close, also through the file sink;
* other aggregating jobs emit changed keys each batch (update mode) into an
  append-only log of (batch, key, value); a key's current value is the one
  from its latest batch, and since a replayed batch emits the same values,
  reading the log this way is exactly-once too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.rules import KeywordRule
from estatelens.functions.runs import run_date
from estatelens.operators.extract import page_records
from estatelens.operators.history import WINNER_ORDER, observation_order
from estatelens.operators.staging import quarantined_listings, stage_listings
from estatelens.schemas import CRAWLED_PAGE_SCHEMA, RAW_SCHEMA, SCRAPED_COLUMNS
from estatelens.session import ship_library

DETAIL_MARKER = "/property/"
END_OF_STREAM = dt.datetime(9999, 12, 30)


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of a landing folder as a stream, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _append_log(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(out_dir)
    return write


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's value from its latest batch in an update log."""
    order = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return log.withColumn("_rank", F.row_number().over(order)).filter("_rank = 1").drop("_rank", "_batch")


def extract_pages_incrementally(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Listing records of detail pages as they land; returns everything extracted so far."""
    ship_library(spark)
    pages = landing_stream(spark, landing, CRAWLED_PAGE_SCHEMA, files_per_batch)
    detail = pages.filter(F.col("url").contains(DETAIL_MARKER) & F.col("status_code").isNotNull()
                          & (F.col("status_code") < 400) & F.col("html").isNotNull())
    records = page_records(detail, keep=("fetched_at",)).select("url", "fetched_at", *SCRAPED_COLUMNS)
    _run(records.writeStream.format("parquet").option("path", out_dir), checkpoint)
    return spark.read.parquet(out_dir)


def stage_stream(spark: SparkSession, landing: str, lga_rules: list[KeywordRule], feed: str, staged_dir: str,
                 quarantine_dir: str, checkpoint_root: str, files_per_batch: int = 1) -> DataFrame:
    """Stage landed raw rows continuously; unreadable numbers go to the quarantine folder."""
    rows = landing_stream(spark, landing, RAW_SCHEMA, files_per_batch)
    staged = stage_listings(rows, lga_rules, feed)
    bad = quarantined_listings(rows, feed)
    _run(staged.writeStream.format("parquet").option("path", staged_dir), f"{checkpoint_root}/staged")
    _run(bad.writeStream.format("parquet").option("path", quarantine_dir), f"{checkpoint_root}/quarantine")
    return spark.read.parquet(staged_dir)


def _tagged_streams(spark: SparkSession, rent_landing: str, sale_landing: str, files_per_batch: int) -> tuple:
    rent = landing_stream(spark, rent_landing, RAW_SCHEMA, files_per_batch)
    sale = landing_stream(spark, sale_landing, RAW_SCHEMA, files_per_batch)
    return rent, sale


def listing_counts_stream(spark: SparkSession, rent_landing: str, sale_landing: str,
                          lga_rules: list[KeywordRule], log_dir: str, checkpoint: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Running staged-row counts per (lga, feed); returns the current counts.

    Each batch publishes all counts, so readers of the log find the full table in its latest batch.
    """
    rent, sale = _tagged_streams(spark, rent_landing, sale_landing, files_per_batch)
    staged = stage_listings(rent, lga_rules, "rent").unionByName(stage_listings(sale, lga_rules, "sale"))
    counts = staged.groupBy("lga", "listing_type").agg(F.count(F.lit(1)).alias("listings"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_append_log(log_dir)), checkpoint)
    return latest_per_key(spark.read.parquet(log_dir), ["lga", "listing_type"]).select(
        "lga", "listing_type", "listings")


def _daily_windows(spark: SparkSession, rent_landing: str, sale_landing: str, lateness: str,
                   files_per_batch: int) -> DataFrame:
    rent, sale = _tagged_streams(spark, rent_landing, sale_landing, files_per_batch)

    def timed(rows: DataFrame, feed: str) -> DataFrame:
        return rows.select(F.lit(feed).alias("listing_type"), F.col("scraped_at").alias("event_time"),
                           run_date(F.col("source_file")).alias("run_date")).withWatermark("event_time", lateness)

    # Each feed has a watermark of its own, and the slower one counts.
    windowed = timed(rent, "rent").unionByName(timed(sale, "sale")).groupBy(
        F.window("event_time", "1 day"), "listing_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("run_date") > F.to_date(F.col("event_time"))).alias("late_rows"))
    return windowed.select("listing_type", F.to_date(F.col("window.start")).alias("day"), "rows", "late_rows")


def longest_delay(rows: DataFrame) -> dt.timedelta:
    """How far a landed row has ever lain behind the newest row of its feed, when runs land in date order.

    ``rows`` holds landed rows with listing_type and run_date. Rows of one run may land in any order.
    """
    runs = rows.groupBy("listing_type", "run_date").agg(F.min("scraped_at").alias("oldest"), F.max("scraped_at").alias("newest"))
    seen = F.max("newest").over(Window.partitionBy("listing_type").orderBy("run_date"))
    seconds = runs.select((F.unix_micros(seen) - F.unix_micros("oldest")).alias("delay")).agg(F.max("delay")).first()[0]
    return dt.timedelta(microseconds=seconds or 0)


def end_landing(spark: SparkSession, folder: str) -> None:
    """Tell the event-time jobs that a landing folder is complete, so that they close all open windows.

    The mark is a row without values from the far future, whose own window never closes.
    """
    mark = spark.createDataFrame([(None,) * (len(RAW_SCHEMA) - 1) + (END_OF_STREAM,)], RAW_SCHEMA)
    mark.coalesce(1).write.mode("append").parquet(folder)


def daily_scrape_counts_stream(spark: SparkSession, rent_landing: str, sale_landing: str, out_dir: str, checkpoint: str,
                               lateness: dt.timedelta, files_per_batch: int = 1) -> DataFrame:
    """Rows scraped per calendar day and feed by event time, with the late ones among them; returns all closed days.

    Event time is ``scraped_at``; in a UTC session day windows fall on the
    stored wall-clock midnights. Each day's count is emitted once, when both
    feeds have come ``lateness`` beyond its end. A row further behind than
    that would be dropped, so take at least the :func:`longest_delay` seen.
    After :func:`end_landing` for both feeds, the next call closes the rest.
    """
    # Rounded up, as intervals are given in whole seconds here.
    days = _daily_windows(spark, rent_landing, sale_landing, f"{int(lateness.total_seconds()) + 1} seconds",
                          files_per_batch)
    _run(days.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint)
    return spark.read.schema(days.schema).parquet(out_dir)


def dedupe_by_url_stream(spark: SparkSession, rent_landing: str, sale_landing: str, log_dir: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """The first observation of every listing URL (smallest scraped_at, then file, then values)."""
    rent, sale = _tagged_streams(spark, rent_landing, sale_landing, files_per_batch)
    rows = rent.withColumn("listing_type", F.lit("rent")).unionByName(
        sale.withColumn("listing_type", F.lit("sale")))
    firsts = rows.filter(F.col("listing_url").isNotNull()).groupBy("listing_url").agg(
        F.min(observation_order(*WINNER_ORDER)).alias("w"))
    _run(firsts.writeStream.outputMode("update").foreachBatch(_append_log(log_dir)), checkpoint)
    log = spark.read.parquet(log_dir)
    best = log.groupBy("listing_url").agg(F.min("w").alias("w"))
    return best.select("listing_url", F.col("w.listing_type").alias("listing_type"),
                       *[F.col(f"w.{c}").alias(c) for c in SCRAPED_COLUMNS],
                       F.col("w.source_file").alias("source_file"), F.col("w.scraped_at").alias("scraped_at"))
