"""Market summaries beyond the published marts, all over staged or cohort rows.

Each is a grouped aggregate with partial aggregation before its shuffle, or a
ranking over an already aggregated table, so none moves more than one small
row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN, area_text
from estatelens.functions.rules import KeywordRule, first_match_label
from estatelens.functions.text import collapse_space
from estatelens.market import DEFAULT_RULES, MarketRules
from estatelens.operators.cohort import in_price_band, is_complete, is_residential
from estatelens.schemas import SCRAPED_COLUMNS


def location_labels(raw_rent: DataFrame, raw_sale: DataFrame, rules: Sequence[KeywordRule],
                    out_col: str) -> DataFrame:
    """Each distinct raw location of both feeds with its rule label and row count.

    Rows are counted per location first (combined map-side, so a location
    holding a large share of rows costs one partial row per task), and the
    rules then run once per distinct location.
    """
    locations = raw_rent.select("location").unionByName(raw_sale.select("location"))
    counted = locations.groupBy("location").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("location", first_match_label("location", list(rules)).alias(out_col), "rows")


def neighborhood_listing_prices(cohort: DataFrame, neighborhood_rules: Sequence[KeywordRule]) -> DataFrame:
    """Mean price and count per neighborhood and feed; unmatched rows form one NULL group."""
    labelled = cohort.select(first_match_label("location", list(neighborhood_rules)).alias("neighborhood"),
                             "listing_type", "price")
    return labelled.groupBy("neighborhood", "listing_type").agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("listing_count"))


def unmatched_locations(staged: DataFrame) -> DataFrame:
    """Staged locations without a district, keyed loosely to guide rule upkeep."""
    keyed = staged.filter(F.col("lga").isNull()).select(
        collapse_space(F.lower(F.col("location"))).alias("location_key"), "listing_type")
    return keyed.groupBy("location_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("listing_type") == "rent").alias("rent_rows"))


def currency_mix(annotated: DataFrame) -> DataFrame:
    """Rows per feed and currency as written, and how many reach the cohort."""
    return annotated.groupBy("listing_type", "currency").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("step_in_scope")).alias("cohort_rows"))


def out_of_band_listings(staged: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Residential, complete staged rows outside their feed's price band, by currency and side."""
    rejected = staged.filter(is_residential(rules) & is_complete() & ~in_price_band(rules))
    rent_lo, _ = rules.rent_band
    sale_lo, _ = rules.sale_band
    low = F.when(F.col("listing_type") == "rent", F.lit(rent_lo)).otherwise(F.lit(sale_lo))
    sided = rejected.withColumn("side", F.when(F.col("price") < low, "below").otherwise("above"))
    return sided.groupBy("listing_type", "currency", "side").agg(
        F.count(F.lit(1)).alias("rows"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def rent_sale_yield(cohort: DataFrame) -> DataFrame:
    """Listing-weighted mean rent and sale per district and the gross yield they imply."""
    rent = F.col("listing_type") == "rent"
    sale = F.col("listing_type") == "sale"
    per_lga = cohort.groupBy("lga").agg(
        F.avg(F.when(rent, F.col("price"))).alias("mean_rent"),
        F.avg(F.when(sale, F.col("price"))).alias("mean_sale"),
        F.count_if(rent).alias("rent_rows"),
        F.count_if(sale).alias("sale_rows"))
    return (per_lga.filter((F.col("rent_rows") > 0) & (F.col("sale_rows") > 0))
            .select("lga", "mean_rent", "mean_sale",
                    (F.col("mean_rent") / F.col("mean_sale") * 100).alias("gross_yield_pct"),
                    "rent_rows", "sale_rows"))


def price_per_sqm(cohort: DataFrame) -> DataFrame:
    """Mean of price per square metre of covered area, per district and feed."""
    sized = cohort.filter(F.col("covered_area").isNotNull() & (F.col("covered_area") > 0))
    return sized.groupBy("lga", "listing_type").agg(
        F.avg(F.col("price") / F.col("covered_area")).alias("mean_price_per_sqm"),
        F.count(F.lit(1)).alias("rows"))


def furnished_premium(cohort: DataFrame) -> DataFrame:
    """Mean rent of furnished against other listings per district, and the premium."""
    furnished = F.coalesce(F.col("is_furnished") == "yes", F.lit(False))
    per_lga = cohort.filter(F.col("listing_type") == "rent").groupBy("lga").agg(
        F.avg(F.when(furnished, F.col("price"))).alias("furnished_mean"),
        F.avg(F.when(~furnished, F.col("price"))).alias("unfurnished_mean"),
        F.count_if(furnished).alias("furnished_rows"),
        F.count_if(~furnished).alias("unfurnished_rows"))
    return per_lga.withColumn("premium_pct", (F.col("furnished_mean") / F.col("unfurnished_mean") - 1) * 100)


def top_property_types(cohort: DataFrame, k: int = 3) -> DataFrame:
    """The k most listed types per district; ties by type name in code point order.

    The ranking window runs over the per-(district, type) counts, which are
    already aggregated and bounded by districts x types.
    """
    counts = cohort.groupBy("lga", "property_type").agg(F.count(F.lit(1)).alias("listings"))
    order = Window.partitionBy("lga").orderBy(F.col("listings").desc(), F.col("property_type").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("lga", "rank", "property_type", "listings")


# Expected form of each scraped column; location, status and type take any text.
_FLAG_COLUMNS = ("is_furnished", "is_serviced", "is_shared")


def _bad_value(name: str):
    col = F.col(name)
    if name in ("bedrooms", "bathrooms", "toilets"):
        return ~col.rlike(INTEGER_PATTERN)
    if name == "price":
        return ~(col.rlike(r"^[0-9]+(\.[0-9]+)?\z") | col.contains("N/A"))
    if name in ("total_area", "covered_area"):
        return ~area_text(col).rlike(NUMBER_PATTERN)
    if name in _FLAG_COLUMNS:
        return col != "yes"
    if name == "currency":
        return ~(col.rlike(r"^[A-Z]{3}\z") | (col == "N/A"))
    return F.lit(False)


def raw_value_profile(raw: DataFrame, feed: str) -> DataFrame:
    """NULLs and malformed values per scraped column of one raw table, in one scan."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in SCRAPED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null_{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & _bad_value(c)).alias(f"bad_{c}"))
    wide = raw.agg(*aggs)
    pairs = ", ".join(f"'{c}', null_{c}, bad_{c}" for c in SCRAPED_COLUMNS)
    return wide.selectExpr(
        f"'{feed}' as listing_type", "total_rows",
        f"stack({len(SCRAPED_COLUMNS)}, {pairs}) as (column_name, null_values, bad_values)",
    ).select("listing_type", "column_name", "total_rows", "null_values", "bad_values")


def rule_coverage(raw_rent: DataFrame, raw_sale: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Per keyword rule: locations and rows it labels, and rows it matches but an earlier rule takes.

    Locations are counted first (one row per distinct location); each then
    lists the priorities of every rule it matches, which are few, so the
    explode stays small. Rules that match nothing still get a row.
    """
    spark = raw_rent.sparkSession
    ordered = list(rules)
    locations = raw_rent.select("location").unionByName(raw_sale.select("location")).groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"))
    lowered = F.lower(F.col("location"))
    hits = F.filter(F.array(*[F.when(lowered.contains(F.lit(r.keyword)), F.lit(r.priority)) for r in ordered]),
                    lambda p: p.isNotNull())
    matched = locations.select("location", "rows", hits.alias("hits")).filter(F.size("hits") > 0)
    exploded = matched.select("rows", F.array_min("hits").alias("first"), F.explode("hits").alias("priority"))
    per_rule = exploded.groupBy("priority").agg(
        F.count_if(F.col("priority") == F.col("first")).alias("locations_labelled"),
        F.sum(F.when(F.col("priority") == F.col("first"), F.col("rows")).otherwise(0)).alias("rows_labelled"),
        F.sum(F.when(F.col("priority") != F.col("first"), F.col("rows")).otherwise(0)).alias("rows_shadowed"))
    meta = spark.createDataFrame([(r.priority, r.keyword, r.label) for r in ordered],
                                 "priority int, keyword string, label string")
    joined = meta.join(F.broadcast(per_rule), "priority", "left")
    return joined.select("priority", "keyword", "label",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("locations_labelled", "rows_labelled", "rows_shadowed")])
