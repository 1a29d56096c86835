"""The two scheduled pipelines: a feed's ingest and the daily mart refresh.

Ingest turns one run's crawl requests and stored pages into listing records,
writes them as one CSV file per chunk and replaces the feed's raw table with
those files' rows. The refresh rebuilds the staging views and the six
intermediate and fact tables from both raw tables. Both write through
all-or-nothing table replacement, and a rerun after a stop writes the same
files into a fresh folder and the same rows into the tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.rules import KeywordRule, load_rules
from estatelens.functions.runs import run_date
from estatelens.market import CATEGORY_OF_FEED, DEFAULT_CITY, DEFAULT_RULES, RAW_TABLE_OF_FEED, MarketRules
from estatelens.operators import crawl, marts
from estatelens.operators.cohort import cohort_filter
from estatelens.operators.staging import quarantined_listings, stage_listings
from estatelens.operators.staging_view import staging_statement
from estatelens.schemas import SCRAPED_COLUMNS, SCRAPED_SCHEMA
from estatelens.session import fresh_dir
from estatelens.sinks.files import write_named_csv
from estatelens.sinks.tables import ensure_database, publish_stored_view, publish_view, replace_table
from estatelens.sources.loaders import QUOTED_CSV_OPTIONS
from estatelens.tables import read_table

log = logging.getLogger(__name__)

RECORD_COLUMNS = ("request_id", "page", "pos") + SCRAPED_COLUMNS + ("chunk_file",)


@dataclass
class IngestResult:
    records: DataFrame
    csv_folder: str
    table: str
    files: list[str]
    skipped_index_pages: int
    unresolved_links: int


@dataclass
class ParsedRun:
    """One run's stored records of one or more feeds, with counts by category."""

    records: DataFrame
    kept_pages: dict[str, int]
    unresolved_links: dict[str, int]


def latest_run_date(requests: DataFrame) -> dt.date:
    """The most recent run date among the crawl requests."""
    return requests.agg(F.max("run_date")).collect()[0][0]


def _requests_of_run(requests: DataFrame, feeds: Sequence[str], day: dt.date) -> DataFrame:
    return requests.filter(F.col("category").isin([CATEGORY_OF_FEED[feed] for feed in feeds])
                           & (F.col("run_date") == F.lit(day)))


def ingest_records(chosen: DataFrame, pages: DataFrame,
                   chunk_size: int = crawl.DEFAULT_CHUNK_SIZE) -> tuple[DataFrame, DataFrame]:
    """One record per link on the kept index pages of the chosen requests, with its page's chunk file; and the links."""
    kept = ("start_page", "end_page", "file_name", "category")
    # Written once: the links choose the pages to parse, and are then joined to the pages' records.
    links = crawl.requested_links(chosen, pages, keep=kept).checkpoint()
    records = crawl.listing_records(links, pages, keep=kept)
    named = records.withColumn("chunk_file", crawl.chunk_file_of_page(chunk_size))
    return named.select(*RECORD_COLUMNS, "category"), links


def parse_run(spark: SparkSession, requests: DataFrame, pages: DataFrame, feeds: Sequence[str], day: dt.date,
              chunk_size: int = crawl.DEFAULT_CHUNK_SIZE) -> ParsedRun:
    """Parse one run's pages of all ``feeds`` together, so that the page store is not read again for each feed.

    The records are stored as Parquet in a fresh folder, one partition per category.
    """
    chosen = _requests_of_run(requests, feeds, day)
    records, links = ingest_records(chosen, pages, chunk_size)
    folder = f"{fresh_dir(spark, f'parsed-{day:%Y%m%d}')}/records"
    records.write.partitionBy("category").parquet(folder)
    unresolved = links.join(pages.select(F.col("url").alias("detail_url")), "detail_url", "left_anti")

    def by_category(rows: DataFrame) -> dict[str, int]:
        return {r["category"]: r["count"] for r in rows.groupBy("category").count().collect()}

    return ParsedRun(spark.read.schema(records.schema).parquet(folder),
                     by_category(crawl.kept_index_pages(chosen, pages)), by_category(unresolved))


def ingest_feed(spark: SparkSession, requests: DataFrame, pages: DataFrame, feed: str, table: str,
                day: dt.date | None = None, chunk_size: int = crawl.DEFAULT_CHUNK_SIZE,
                parsed: ParsedRun | None = None) -> IngestResult:
    """Run one feed's ingest end to end and return its records and bookkeeping.

    The CSV chunk files are made from the run's stored records, and the raw
    table is replaced from the CSV files themselves. ``parsed`` is what
    :func:`parse_run` made of this run, if it parsed several feeds together.
    """
    category = CATEGORY_OF_FEED[feed]
    day = day or latest_run_date(requests)
    parsed = parsed or parse_run(spark, requests, pages, [feed], day, chunk_size)
    records = parsed.records.filter(F.col("category") == category).select(*RECORD_COLUMNS)
    csv_dir = f"{fresh_dir(spark, f'ingest-{feed}-{day:%Y%m%d}')}/csv"
    files = write_named_csv(records, csv_dir, "chunk_file", SCRAPED_COLUMNS)
    skipped = crawl.manifest_rows(_requests_of_run(requests, [feed], day)) - parsed.kept_pages.get(category, 0)
    unresolved = parsed.unresolved_links.get(category, 0)
    log.info("ingest %s %s: %d index pages skipped, %d links unresolved", feed, day, skipped, unresolved)
    # The folder holds this run's files and no others, whatever their names; a run without files empties the table.
    rows = spark.read.schema(SCRAPED_SCHEMA).options(**QUOTED_CSV_OPTIONS).csv(csv_dir) if files else \
        spark.createDataFrame([], SCRAPED_SCHEMA)
    replace_table(rows.withColumn("source_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)), table)
    return IngestResult(records, csv_dir, table, files, skipped, unresolved)


def _ingest_job(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    requests = read_table(spark, folder, "crawl_requests")
    pages = read_table(spark, folder, "crawled_pages")
    database = "listings_raw"
    ensure_database(spark, database)
    result = ingest_feed(spark, requests, pages, feed, f"{database}.{feed}_listings_raw")
    return result.records


def ingest_rent_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's rent ingest: records, chunk CSV files and the replaced raw rent table."""
    return _ingest_job(spark, folder, "rent")


def ingest_sale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's sale ingest: records, chunk CSV files and the replaced raw sale table."""
    return _ingest_job(spark, folder, "sale")


# Published model names, in refresh order.
MODELS = ("stg_rental_listings", "stg_sale_listings", "int_property_metrics", "int_bedroom_bathroom_analysis",
          "fct_neighborhood_price_analysis", "fct_property_type_analysis", "fct_bedroom_price_analysis",
          "fct_total_listings")


def _latest_day(raw: DataFrame):
    return raw.agg(F.max(run_date(F.col("source_file")))).collect()[0][0]


def refresh_marts(spark: SparkSession, raw_rent: DataFrame, raw_sale: DataFrame, lga_rules: list[KeywordRule],
                  database: str, rules: MarketRules = DEFAULT_RULES, city: str = DEFAULT_CITY,
                  require_same_latest_run: bool = True) -> DataFrame:
    """Rebuild the staging views, the quarantine and the six tables; return (model, row_count).

    The staged rows are read once: one aggregation by feed, cohort membership,
    district, type and bedrooms gives both staging views' row counts and the
    cohort's price sums and counts, from which every intermediate and fact
    table follows exactly. It is checkpointed (one row per combination seen),
    so the raw tables are scanned once for the counts and the six tables, and
    once more for the quarantine.
    """
    if require_same_latest_run and "source_file" in raw_rent.columns:
        rent_day, sale_day = _latest_day(raw_rent), _latest_day(raw_sale)
        if rent_day != sale_day:
            raise RuntimeError(f"feeds are at different runs (rent {rent_day}, sale {sale_day}); "
                               "refresh after both latest loads")
    ensure_database(spark, database)
    staged_rent = stage_listings(raw_rent, lga_rules, "rent", city)
    staged_sale = stage_listings(raw_sale, lga_rules, "sale", city)
    publish_view(staged_rent, "stg_rental_listings")
    publish_view(staged_sale, "stg_sale_listings")
    quarantine = quarantined_listings(raw_rent, "rent", city).unionByName(quarantined_listings(raw_sale, "sale", city))
    replace_table(quarantine, f"{database}.quarantined_listings")
    in_cohort = cohort_filter(rules, districts=[r.label for r in lga_rules])
    summary = (staged_rent.unionByName(staged_sale)
               .withColumn("in_cohort", F.coalesce(in_cohort, F.lit(False)))
               .groupBy("listing_type", "in_cohort", "lga", "property_type", "bedrooms")
               .agg(F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("listing_count"))
               .checkpoint())
    cube = summary.filter("in_cohort").drop("in_cohort")
    property_metrics = marts.metrics_from_cube(cube, "lga", "property_type", "listing_type")
    bedroom_metrics = marts.metrics_from_cube(cube, "lga", "bedrooms", "listing_type")
    tables = {
        "int_property_metrics": property_metrics,
        "int_bedroom_bathroom_analysis": bedroom_metrics,
        "fct_neighborhood_price_analysis": marts.neighborhood_price_analysis(property_metrics),
        "fct_property_type_analysis": marts.property_type_price_analysis(property_metrics),
        "fct_bedroom_price_analysis": marts.bedroom_price_analysis(bedroom_metrics),
        "fct_total_listings": marts.total_listings_by_bedrooms(bedroom_metrics),
    }
    staged_counts = {r["listing_type"]: r["n"] for r in
                     summary.groupBy("listing_type").agg(F.sum("listing_count").alias("n")).collect()}
    counts = {"stg_rental_listings": staged_counts.get("rent", 0), "stg_sale_listings": staged_counts.get("sale", 0)}
    for name, df in tables.items():
        replace_table(df, f"{database}.{name}")
        counts[name] = spark.table(f"{database}.{name}").count()
    return spark.createDataFrame([(m, int(counts[m])) for m in MODELS], "model string, row_count bigint")


def refresh_from_tables(spark: SparkSession, rent_table: str, sale_table: str, lga_rules: list[KeywordRule],
                        database: str, require_same_latest_run: bool = True) -> DataFrame:
    """The refresh over raw tables of the catalog, such as those that the ingest replaces, given by name.

    The staging models also become views of ``database``, which outlive the session and follow the raw tables.
    """
    counts = refresh_marts(spark, spark.table(rent_table), spark.table(sale_table), lga_rules, database,
                           require_same_latest_run=require_same_latest_run)
    for name, table, feed in (("stg_rental_listings", rent_table, "rent"), ("stg_sale_listings", sale_table, "sale")):
        publish_stored_view(spark, f"{database}.{name}", staging_statement(table, lga_rules, feed))
    return counts


def ingest_and_refresh(spark: SparkSession, requests: DataFrame, pages: DataFrame, lga_rules: list[KeywordRule],
                       raw_database: str, mart_database: str) -> DataFrame:
    """The whole daily run, from the latest crawl's stored pages to the price tables; one row count per model.

    The refresh starts once both raw tables hold the crawl, and reads them by
    name. If a feed's ingest fails, the price tables stay as they were.
    """
    ensure_database(spark, raw_database)
    tables = {feed: f"{raw_database}.{name}" for feed, name in RAW_TABLE_OF_FEED.items()}
    day = latest_run_date(requests)
    parsed = parse_run(spark, requests, pages, list(tables), day)
    for feed, table in tables.items():
        ingest_feed(spark, requests, pages, feed, table, day, parsed=parsed)
    # Both tables hold the same crawl; one without listings has no files that would tell its date.
    return refresh_from_tables(spark, tables["rent"], tables["sale"], lga_rules, mart_database,
                               require_same_latest_run=False)


def crawl_to_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run over a folder's stored crawl; returns the district price table it publishes."""
    rules = load_rules(read_table(spark, folder, "area_rules"), "lga")
    ingest_and_refresh(spark, read_table(spark, folder, "crawl_requests"), read_table(spark, folder, "crawled_pages"),
                       rules, "daily_raw", "daily_marts")
    return spark.table("daily_marts.fct_neighborhood_price_analysis")


def refresh_listing_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The daily refresh of the staging views and the six tables; one row count per model."""
    rules = load_rules(read_table(spark, folder, "area_rules"), "lga")
    return refresh_marts(spark, read_table(spark, folder, "rent_listings_raw"),
                         read_table(spark, folder, "sale_listings_raw"), rules, "listing_marts")
