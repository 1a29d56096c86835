"""The intermediate and fact models over the residential cohort.

The intermediate models group the cohort by district, type or bedrooms and
feed; the fact models aggregate those few hundred rows again. Partial
aggregation happens before the shuffle, so however large the cohort, only one
small row per group and task crosses the network. The fact means are means of
per-group means, not weighted by count, rounded to 2 places (halves away from
zero) only at the last level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _group_price(cohort: DataFrame, *keys: str) -> DataFrame:
    return cohort.groupBy(*keys).agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("listing_count"))


def property_metrics(cohort: DataFrame) -> DataFrame:
    """Mean price and row count by lga, property_type and listing_type."""
    return _group_price(cohort, "lga", "property_type", "listing_type")


def distinct_property_metrics(cohort: DataFrame) -> DataFrame:
    """The published form of the metrics: distinct rows (the group keys already make them unique)."""
    return property_metrics(cohort).distinct()


def bedroom_metrics(cohort: DataFrame) -> DataFrame:
    """Mean price and row count by lga, bedrooms and listing_type."""
    return _group_price(cohort, "lga", "bedrooms", "listing_type")


def _feed_mean(feed: str) -> Column:
    return F.round(F.avg(F.when(F.col("listing_type") == feed, F.col("avg_price"))), 2)


def _side_by_side(metrics: DataFrame, *keys: str) -> DataFrame:
    return metrics.groupBy(*keys).agg(
        _feed_mean("rent").alias("avg_rent_price"),
        _feed_mean("sale").alias("avg_sale_price"),
        F.sum("listing_count").alias("num_listings"),
    )


def neighborhood_price_analysis(metrics: DataFrame) -> DataFrame:
    """Per lga, the unweighted mean of per-type means for rent and for sale."""
    return _side_by_side(metrics, "lga")


def property_type_price_analysis(metrics: DataFrame) -> DataFrame:
    """Per property type, the unweighted mean of per-district means for rent and for sale."""
    return _side_by_side(metrics, "property_type")


def bedroom_price_analysis(bedroom_metric_rows: DataFrame) -> DataFrame:
    """Rent and sale means side by side per lga and bedrooms, ascending by bedrooms."""
    return _side_by_side(bedroom_metric_rows, "lga", "bedrooms").orderBy("bedrooms")


def total_listings_by_bedrooms(bedroom_metric_rows: DataFrame) -> DataFrame:
    """Cohort size per bedroom count over both feeds."""
    return bedroom_metric_rows.groupBy("bedrooms").agg(F.sum("listing_count").alias("total_listings"))


def cohort_cube(cohort: DataFrame) -> DataFrame:
    """Price sums and counts by lga, property_type, bedrooms and listing_type.

    One pass over the cohort yields every intermediate model exactly: both
    group by a subset of these keys, and a mean is a sum over a count. The
    result has at most (districts x types x bedroom counts x feeds) rows.
    """
    return cohort.groupBy("lga", "property_type", "bedrooms", "listing_type").agg(
        F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("listing_count"))


def metrics_from_cube(cube: DataFrame, *keys: str) -> DataFrame:
    """An intermediate model rebuilt from :func:`cohort_cube` rows."""
    return cube.groupBy(*keys).agg(
        (F.sum("price_sum") / F.sum("listing_count")).alias("avg_price"),
        F.sum("listing_count").alias("listing_count"))


def price_trend(cohort_with_run: DataFrame) -> DataFrame:
    """The district price analysis computed separately for each run date.

    ``cohort_with_run`` is the cohort with a ``run_date`` column; grouping by
    run first keeps each run's means of means independent.
    """
    per_type = _group_price(cohort_with_run, "run_date", "lga", "property_type", "listing_type")
    return _side_by_side(per_type, "run_date", "lga")
