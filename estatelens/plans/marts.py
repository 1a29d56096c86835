"""Reporting jobs over a data folder: staging, cohort, marts and market summaries.

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import insights, marts
from estatelens.operators.funnel import annotate_rules, funnel_counts
from estatelens.operators.staging import quarantined_listings
from estatelens.plans.common import cohort_of, district_rules, staged_feeds, staged_union
from estatelens.tables import read_raw


def stage_rent_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Rent rows typed, filtered and labelled with their district; unreadable numbers left out."""
    return staged_feeds(spark, folder)[0]


def stage_sale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows typed, filtered and labelled with their district; unreadable numbers left out."""
    return staged_feeds(spark, folder)[1]


def numeric_cast_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that pass the staging filters but hold a number that cannot be read, with the failing columns."""
    return quarantined_listings(read_raw(spark, folder, "rent"), "rent").unionByName(
        quarantined_listings(read_raw(spark, folder, "sale"), "sale"))


def residential_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Residential, complete, plausibly priced listings of both feeds in the analysed districts."""
    return cohort_of(spark, folder)


def property_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and row count per district, property type and feed over the cohort."""
    return marts.property_metrics(cohort_of(spark, folder))


def distinct_property_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The per-district, per-type, per-feed metrics as published (distinct rows)."""
    return marts.distinct_property_metrics(cohort_of(spark, folder))


def bedroom_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and row count per district, bedroom count and feed over the cohort."""
    return marts.bedroom_metrics(cohort_of(spark, folder))


def neighborhood_price_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, rent and sale price levels as unweighted means of per-type means."""
    return marts.neighborhood_price_analysis(marts.property_metrics(cohort_of(spark, folder)))


def property_type_price_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Per property type, rent and sale price levels as unweighted means of per-district means."""
    return marts.property_type_price_analysis(marts.property_metrics(cohort_of(spark, folder)))


def bedroom_price_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Rent and sale mean price side by side per district and bedroom count, by bedrooms."""
    return marts.bedroom_price_analysis(marts.bedroom_metrics(cohort_of(spark, folder)))


def total_listings_by_bedrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort size per bedroom count over both feeds."""
    return marts.total_listings_by_bedrooms(marts.bedroom_metrics(cohort_of(spark, folder)))


def classify_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw location with its district and row count, to audit the district rules."""
    return insights.location_labels(read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale"),
                                    district_rules(spark, folder, "lga"), "lga")


def classify_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw location with its neighborhood and row count, by the finer rules."""
    return insights.location_labels(read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale"),
                                    district_rules(spark, folder, "neighborhood"), "neighborhood")


def neighborhood_listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and count per neighborhood and feed over the cohort."""
    return insights.neighborhood_listing_prices(cohort_of(spark, folder),
                                                district_rules(spark, folder, "neighborhood"))


def unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged locations no district rule matches, grouped loosely, to guide rule upkeep."""
    return insights.unmatched_locations(staged_union(spark, folder))


def _annotated(spark: SparkSession, folder: str) -> DataFrame:
    lga = district_rules(spark, folder)
    return annotate_rules(read_raw(spark, folder, "rent"), lga, "rent").unionByName(
        annotate_rules(read_raw(spark, folder, "sale"), lga, "sale"))


def filter_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after each staging and cohort rule, per feed, to show where listings are lost."""
    return funnel_counts(_annotated(spark, folder))


def currency_mix_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed and currency and how many reach the cohort, since currencies are averaged together."""
    return insights.currency_mix(_annotated(spark, folder))


def out_of_band_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Residential, complete staged rows rejected only by the price band, by feed, currency and side."""
    return insights.out_of_band_listings(staged_union(spark, folder))


def rent_sale_yield_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, listing-weighted mean rent and sale prices and the gross yield they imply."""
    return insights.rent_sale_yield(cohort_of(spark, folder))


def price_per_sqm_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Per district and feed, the mean price per square metre of covered area."""
    return insights.price_per_sqm(cohort_of(spark, folder))


def furnished_premium_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, mean rent of furnished listings against the others and the premium."""
    return insights.furnished_premium(cohort_of(spark, folder))


def top_property_types_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    """The three most listed property types in each district over both feeds."""
    return insights.top_property_types(cohort_of(spark, folder))


def raw_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and scraped column, NULLs and values not in the form staging expects."""
    return insights.raw_value_profile(read_raw(spark, folder, "rent"), "rent").unionByName(
        insights.raw_value_profile(read_raw(spark, folder, "sale"), "sale"))


def district_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much each district rule labels, and how much it loses to earlier rules."""
    return insights.rule_coverage(read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale"),
                                  district_rules(spark, folder, "lga"))
