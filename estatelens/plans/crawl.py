"""Crawl and extraction jobs over a data folder's requests and page store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import agents, crawl, extract
from estatelens.plans.common import district_rules
from estatelens.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "crawl_requests"), read_table(spark, folder, "crawled_pages")


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per index page each crawl request asks for, with its URL."""
    return crawl.page_manifest(read_table(spark, folder, "crawl_requests"))


def page_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's page range cut into chunks of 20 pages with each chunk's CSV file name."""
    return crawl.page_chunks(read_table(spark, folder, "crawl_requests"))


def skip_failed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Requested index pages stored with a good status and a body; the others are dropped."""
    return crawl.skip_failed_pages(*_inputs(spark, folder))


def crawl_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, index pages asked for, fetched well, failed and never stored."""
    return crawl.crawl_health_report(*_inputs(spark, folder))


def missing_index_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Requested index pages absent from the page store, to fetch again."""
    return crawl.missing_index_pages(*_inputs(spark, folder))


def extract_detail_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing card's detail URL on the kept index pages of every request."""
    return crawl.extract_detail_links(*_inputs(spark, folder))


def resolve_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every detail link with its stored page (status and html), missing pages kept."""
    requests, pages = _inputs(spark, folder)
    return crawl.resolve_detail_pages(crawl.extract_detail_links(requests, pages), pages)


def broken_detail_links(spark: SparkSession, folder: str) -> DataFrame:
    """Detail links whose page is missing, failed or an HTTP error."""
    requests, pages = _inputs(spark, folder)
    return crawl.broken_detail_links(crawl.extract_detail_links(requests, pages), pages)


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """One 13-field listing record per detail link, as written to the chunk CSV files."""
    requests, pages = _inputs(spark, folder)
    return crawl.listing_records(crawl.extract_detail_links(requests, pages), pages)


def repeated_card_links(spark: SparkSession, folder: str) -> DataFrame:
    """Detail links on more than one card across the latest run's kept index pages."""
    return crawl.repeated_card_links(*_inputs(spark, folder))


def extract_address(spark: SparkSession, folder: str) -> DataFrame:
    """The location text of the first address element of each stored page."""
    return extract.extract_address(read_table(spark, folder, "crawled_pages"))


def extract_price_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The price and currency content attributes of each stored page."""
    return extract.extract_price_currency(read_table(spark, folder, "crawled_pages"))


def extract_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Status, room counts, type and areas from the labelled cells of each stored page."""
    return extract.extract_attributes(read_table(spark, folder, "crawled_pages"))


def extract_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Serviced, furnished and shared marks from the cell labels of each stored page."""
    return extract.extract_flags(read_table(spark, folder, "crawled_pages"))


def near_duplicate_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Detail pages, reposted ones included, whose descriptions are nearly the same text, grouped."""
    from estatelens.operators.near_duplicates import near_duplicate_pages

    return near_duplicate_pages(read_table(spark, folder, "crawled_pages").unionByName(
        read_table(spark, folder, "reposted_pages")))


def agent_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """How many homes each agent offers in the latest crawl, where, at what price and with what share."""
    requests, pages = _inputs(spark, folder)
    latest = requests.agg(F.max("run_date")).first()[0]
    return agents.agent_market_share(requests.filter(F.col("run_date") == F.lit(latest)), pages,
                                     district_rules(spark, folder))
