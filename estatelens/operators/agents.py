"""What each agent offers, from the listing cards and detail pages of a crawl."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numbers import unsigned_number
from estatelens.functions.rules import KeywordRule, first_match_label
from estatelens.operators.crawl import is_fetched_well, listing_records, pages_likely_among, requested_pages
from estatelens.operators.extract import card_offers
from estatelens.operators.stats import exact_percentiles, value_counts
from estatelens.session import ship_library, spread_for_python, work_root

FEED_OF_CATEGORY = {"for_rent": "rent", "for_sale": "sale"}


def agent_offers(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """(listing_type, agent, detail_url), each once, of the cards on the requested index pages."""
    ship_library(pages.sparkSession)
    feed = F.create_map(*[F.lit(x) for pair in FEED_OF_CATEGORY.items() for x in pair])[F.col("category")]
    wanted = requested_pages(requests).select("url", "base_url", feed.alias("listing_type")).filter(
        F.col("listing_type").isNotNull()).distinct()
    stored = pages.filter(is_fetched_well()).select("url", "html")
    parsed = spread_for_python(pages_likely_among(stored, wanted.select("url")), basis=stored).select(
        "url", card_offers("html").alias("offers"))
    return wanted.join(parsed, "url").select("listing_type", "base_url", F.inline("offers")).select(
        "listing_type", "agent", F.concat("base_url", "href").alias("detail_url")).distinct()


def agent_market_share(requests: DataFrame, pages: DataFrame, lga_rules: Sequence[KeywordRule]) -> DataFrame:
    """Per feed and agent: listings, share of the feed's listings, districts and exact median price.

    A listing under several agents counts for each of them, and once in the
    feed's total. Each page is parsed once; its small records are checkpointed.
    """
    work_root(pages.sparkSession)
    offers = agent_offers(requests, pages).checkpoint()
    listings = offers.select("listing_type", "detail_url").distinct()
    homes = listing_records(listings, pages, key=("listing_type", "detail_url")).select(
        "listing_type", "detail_url", unsigned_number(F.col("price")).alias("price"),
        first_match_label("location", list(lga_rules)).alias("lga"))
    offered = offers.join(homes, ["listing_type", "detail_url"]).checkpoint()
    keys = ["listing_type", "agent"]
    medians = exact_percentiles(value_counts(offered, keys, F.col("price")), keys, [0.5]).select(
        *keys, F.col("pct")[0].alias("median_price"))
    totals = listings.groupBy("listing_type").agg(F.count(F.lit(1)).alias("all_listings"))
    return offered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("lga").alias("districts")).join(
        totals, "listing_type").join(medians, keys, "left").select(
        *keys, "listings", (F.col("listings") / F.col("all_listings")).alias("share"), "districts", "median_price")
