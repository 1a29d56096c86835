"""Price distributions: exact ones against SQL, the rest against brute force and stated bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from estatelens.plans import stats, stats_sql
from estatelens.plans.common import cohort_of
from frames import assert_same_bag, duck_connection, rows_of_duck, rows_of_spark

SQL_QUERIES = ["median_price_by_group", "avg_median_price_by_type", "price_deciles_by_lga", "price_anomaly_flags",
               "sale_listing_yields"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    result = getattr(stats, name)(spark, folder)
    cols, expected = rows_of_duck(duck_connection(folder), getattr(stats_sql, name.upper() + "_SQL"))
    assert result.columns == cols
    assert_same_bag(rows_of_spark(result), expected, rel_tol=1e-9, label=name)


def _groups(spark, folder, keys):
    out = defaultdict(list)
    for r in cohort_of(spark, folder).select(*keys, "price").collect():
        out[tuple(r[k] for k in keys)].append(r.price)
    return out


def _rank_ok(prices, value, q, tol=0.01):
    n = len(prices)
    below = sum(p < value for p in prices)
    at_most = sum(p <= value for p in prices)
    return value in prices and below <= (q + tol) * n and at_most >= (q - tol) * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_median_rank(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    groups = _groups(spark, folder, ["lga", "listing_type"])
    result = stats.approx_median_price_by_lga(spark, folder).collect()
    assert len(result) == len(groups)
    for r in result:
        prices = groups[(r.lga, r.listing_type)]
        assert r.rows == len(prices)
        assert _rank_ok(prices, r.median_price, 0.5)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quartiles_rank_and_order(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    groups = _groups(spark, folder, ["property_type", "listing_type"])
    by_group = defaultdict(dict)
    for r in stats.approx_price_quantiles_by_type(spark, folder).collect():
        prices = groups[(r.property_type, r.listing_type)]
        assert r.rows == len(prices)
        assert _rank_ok(prices, r.price, r.q)
        by_group[(r.property_type, r.listing_type)][r.q] = r.price
    assert set(by_group) == set(groups)
    for qs in by_group.values():
        assert qs[0.25] <= qs[0.5] <= qs[0.75]


def _trimmed(prices):
    current = np.array(prices, dtype=float)
    rounds = 0
    while True:
        m, s = current.mean(), current.std()
        keep = np.abs(current - m) <= 3 * s
        if keep.all():
            return m, len(current), rounds
        current = current[keep]
        rounds += 1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_trimmed_mean_brute_force(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    groups = _groups(spark, folder, ["lga", "listing_type"])
    result = stats.trimmed_mean_price_by_lga(spark, folder).collect()
    assert len(result) == len(groups)
    for r in result:
        m, kept, rounds = _trimmed(groups[(r.lga, r.listing_type)])
        assert math.isclose(r.trimmed_mean, m, rel_tol=1e-9)
        assert (r.kept_rows, r.rounds) == (kept, rounds)


def test_trimmed_mean_removes_outliers_repeatedly(spark):
    prices = [100.0] * 30 + [110.0] * 30 + [10_000.0, 1_000_000.0]
    rows = [("A", "rent", p) for p in prices]
    cohort = spark.createDataFrame(rows, "lga string, listing_type string, price double")
    from estatelens.operators.stats import trimmed_mean_price_by_lga

    r = trimmed_mean_price_by_lga(cohort).collect()[0]
    m, kept, rounds = _trimmed(prices)
    assert (r.kept_rows, r.rounds) == (kept, rounds) and rounds >= 2
    assert math.isclose(r.trimmed_mean, m)


def test_stratified_sample_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    groups = _groups(spark, folder, ["lga", "listing_type"])
    sample = stats.stratified_listing_sample(spark, folder)
    again = stats.stratified_listing_sample(spark, folder)
    got = rows_of_spark(sample)
    assert_same_bag(got, rows_of_spark(again))
    taken = defaultdict(int)
    for r in sample.select("lga", "listing_type").collect():
        taken[(r.lga, r.listing_type)] += 1
    for key, prices in groups.items():
        n = len(prices)
        assert abs(taken[key] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    cohort = rows_of_spark(cohort_of(spark, folder))
    pool = defaultdict(int)
    for r in cohort:
        pool[r] += 1
    for r in got:
        pool[r] -= 1
        assert pool[r] >= 0


def test_row_level_group_median(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from estatelens.operators.stats import with_group_median

    cohort = cohort_of(spark, f"{data_root}/odd")
    got = with_group_median(cohort)
    window = Window.partitionBy("lga", "property_type", "listing_type")
    want = cohort.withColumn("median_price", F.percentile("price", 0.5).over(window))
    assert_same_bag(rows_of_spark(got), rows_of_spark(want))


def test_exact_percentiles_of_one_very_large_group(spark):
    """A made-up group of 40,000 distinct prices is spread over tasks and still exact, beside tiny and null groups."""
    from pyspark.sql import functions as F

    from estatelens.operators.stats import DECILES, exact_percentiles

    hot = spark.range(40_000).select(F.lit("hot").alias("k"), (F.col("id") * 1.5).alias("v"), (F.col("id") % 3 + 1).alias("n"))
    small = spark.createDataFrame([("one", 7.0, 1), ("two", 1.0, 1), ("two", 2.0, 1), (None, 5.0, 4), ("gone", None, 2)],
                                  "k string, v double, n long")
    got = {r.k: r for r in exact_percentiles(hot.unionByName(small), ["k"], DECILES).collect()}
    values = np.repeat(np.arange(40_000) * 1.5, np.arange(40_000) % 3 + 1)
    assert set(got) == {"hot", "one", "two", None}
    assert got["hot"].rows == len(values)
    assert np.allclose(got["hot"].pct, np.quantile(values, DECILES), rtol=1e-12)
    assert got["one"].pct == [7.0] * 9 and got[None].pct == [5.0] * 9
    assert np.allclose(got["two"].pct, np.quantile([1.0, 2.0], DECILES))
