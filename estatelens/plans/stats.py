"""Price-distribution jobs over a data folder's residential cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.runs import run_date
from estatelens.operators import stats
from estatelens.plans.common import cohort_of
from estatelens.tables import read_raw


def median_price_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median price per district, property type and feed over the cohort."""
    return stats.median_price_by_group(cohort_of(spark, folder))


def avg_median_price_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per property type, the mean of the exact group medians."""
    return stats.avg_median_price_by_type(stats.median_price_by_group(cohort_of(spark, folder)))


def price_deciles_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated price deciles per district and feed."""
    return stats.price_deciles_by_lga(cohort_of(spark, folder))


def approx_median_price_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per district and feed, for cheap large refreshes."""
    return stats.approx_median_price_by_lga(cohort_of(spark, folder))


def approx_price_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles per property type and feed."""
    return stats.approx_price_quantiles_by_type(cohort_of(spark, folder))


def trimmed_mean_price_by_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per district and feed after repeatedly removing 3-sigma outliers."""
    return stats.trimmed_mean_price_by_lga(cohort_of(spark, folder))


def price_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows far from their group on a log-price robust z-score."""
    return stats.price_anomaly_flags(cohort_of(spark, folder))


def stratified_listing_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded random tenth of the cohort, for quick exploration."""
    return stats.stratified_sample(cohort_of(spark, folder))


def listing_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-price model per feed: trained on earlier runs, measured on the latest run."""
    from pyspark.sql import functions as F

    from estatelens.functions.runs import run_date
    from estatelens.operators.models import price_model_report

    cohort = cohort_of(spark, folder, keep=("source_file",)).withColumn("run_date", run_date(F.col("source_file")))
    latest = cohort.agg(F.max("run_date")).collect()[0][0]
    return price_model_report(cohort, latest)


def listing_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort listings clustered into market segments by price per room, size and district level."""
    from estatelens.operators.models import market_segments

    return market_segments(cohort_of(spark, folder))


def sale_listing_yields(spark: SparkSession, folder: str) -> DataFrame:
    """The rent and yield to expect of every home in the latest sale run, from the latest rent run."""
    cohort = cohort_of(spark, folder, keep=("listing_url", "source_file", "scraped_at"))

    def latest(feed: str) -> DataFrame:
        day = read_raw(spark, folder, feed).agg(F.max(run_date(F.col("source_file")))).first()[0]
        return cohort.filter((F.col("listing_type") == feed) & (run_date(F.col("source_file")) == F.lit(day)))

    return stats.sale_listing_yields(latest("rent"), latest("sale"))
