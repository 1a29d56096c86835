"""Per-row rule outcomes, for counting where listings are lost.

:func:`annotate_rules` types a raw row exactly as staging would and adds one
boolean per rule, each cumulative with the ones before it. Counting those
flags in one aggregation gives the whole funnel in a single scan, with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numbers import area_text, read_count, read_double
from estatelens.functions.rules import KeywordRule, first_match_label
from estatelens.market import DEFAULT_CITY, DEFAULT_RULES, MarketRules
from estatelens.operators.cohort import in_price_band, in_scope, is_complete, is_residential
from estatelens.operators.staging import has_bad_number, in_city, is_priced, not_land

# Funnel steps in the order they are applied.
FUNNEL_STEPS = ("read", "priced", "in_city", "not_land", "numbers_valid", "residential", "price_band",
                "complete", "in_scope")


def annotate_rules(raw: DataFrame, lga_rules: Sequence[KeywordRule], feed: str, city: str = DEFAULT_CITY,
                   rules: MarketRules = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """Typed staging columns plus one cumulative flag per funnel step.

    Typed values are read only where the text is a number, so flags can be
    computed for every raw row without a cast error.
    """
    typed = raw.select(
        *[F.col(c) for c in keep],
        F.lit(feed).alias("listing_type"),
        F.col("location"),
        F.col("currency"),
        F.col("property_type"),
        F.col("is_furnished"),
        is_priced().alias("_priced"),
        in_city(city).alias("_in_city"),
        not_land().alias("_not_land"),
        (~has_bad_number()).alias("_numbers_ok"),
        first_match_label("location", list(lga_rules)).alias("lga"),
        read_count(F.col("bedrooms")).alias("bedrooms"),
        read_count(F.col("bathrooms")).alias("bathrooms"),
        read_count(F.col("toilets")).alias("toilets"),
        read_double(area_text(F.col("covered_area"))).alias("covered_area"),
        read_double(F.col("price")).alias("price"),
    )
    priced = F.coalesce(F.col("_priced"), F.lit(False))
    city_ok = priced & F.coalesce(F.col("_in_city"), F.lit(False))
    land_ok = city_ok & F.coalesce(F.col("_not_land"), F.lit(False))
    numbers_ok = land_ok & F.coalesce(F.col("_numbers_ok"), F.lit(True))
    residential = numbers_ok & F.coalesce(is_residential(rules), F.lit(False))
    banded = residential & F.coalesce(in_price_band(rules), F.lit(False))
    complete = banded & is_complete()
    scoped = complete & F.coalesce(in_scope(rules), F.lit(False))
    return (typed
            .withColumn("step_read", F.lit(True))
            .withColumn("step_priced", priced)
            .withColumn("step_in_city", city_ok)
            .withColumn("step_not_land", land_ok)
            .withColumn("step_numbers_valid", numbers_ok)
            .withColumn("step_residential", residential)
            .withColumn("step_price_band", banded)
            .withColumn("step_complete", complete)
            .withColumn("step_in_scope", scoped)
            .drop("_priced", "_in_city", "_not_land", "_numbers_ok"))


def funnel_counts(annotated: DataFrame) -> DataFrame:
    """Rows remaining after each step, per feed: one row per (listing_type, step)."""
    counts = annotated.groupBy("listing_type").agg(
        *[F.count_if(F.col(f"step_{s}")).alias(f"n{i}") for i, s in enumerate(FUNNEL_STEPS, start=1)])
    pairs = ", ".join(f"{i}, '{s}', n{i}" for i, s in enumerate(FUNNEL_STEPS, start=1))
    return counts.selectExpr(
        "listing_type", f"stack({len(FUNNEL_STEPS)}, {pairs}) as (step_no, step, rows_remaining)"
    ).select("listing_type", F.col("step_no").cast("int"), "step", F.col("rows_remaining").cast("bigint"))
