"""Learned views: the price model beats its baseline; segments cover the cohort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.operators.models import market_segments
from estatelens.plans import stats
from estatelens.plans.common import cohort_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_price_model_beats_baseline(spark, data_root, dataset):
    rows = {r.listing_type: r for r in stats.listing_price_model(spark, f"{data_root}/{dataset}").collect()}
    assert set(rows) == {"rent", "sale"}
    for r in rows.values():
        assert r.train_rows > 0 and r.test_rows > 0
        assert r.rmse_model <= 0.97 * r.rmse_baseline


def test_segments_cover_cohort(spark, data_root):
    folder = f"{data_root}/odd"
    segments = stats.listing_segments(spark, folder)
    cohort = cohort_of(spark, folder)
    assert segments.count() == cohort.count()
    per_feed = {(r.listing_type, r.segment) for r in segments.select("listing_type", "segment").distinct().collect()}
    assert {feed for feed, _ in per_feed} == {"rent", "sale"}
    assert all(0 <= seg < 5 for _, seg in per_feed)


def test_segments_read_the_cohort_once(spark, data_root):
    cohort = cohort_of(spark, f"{data_root}/odd").checkpoint()
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    def feed_rows(feed):
        rows = cohort.filter(F.col("listing_type") == feed).drop("listing_type")
        return rows.mapInArrow(counted, rows.schema).withColumn("listing_type", F.lit(feed)).select(cohort.columns)

    segments = market_segments(feed_rows("rent").unionByName(feed_rows("sale")))
    assert segments.agg(F.count("segment")).first()[0] == rows.value == cohort.count()
