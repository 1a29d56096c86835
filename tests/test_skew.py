"""Results stay exact when one URL, one location and one group of copies hold a third of all rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from estatelens.plans import marts, marts_sql
from estatelens.schemas import RAW_SCHEMA
from estatelens.tables import read_table
from frames import assert_same_bag, duck_connection, rows_of_duck, rows_of_spark

TABLES = ("rent_listings_raw", "sale_listings_raw", "area_rules", "crawl_requests", "crawled_pages",
          "schema_fields")


@pytest.fixture(scope="module")
def skewed_folder(spark, data_root, tmp_path_factory):
    """The odd tables plus a made-up hot listing: about a third of the rent rows are its observations."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    source = f"{data_root}/odd"
    for name in TABLES:
        if name != "rent_listings_raw":
            shutil.copy(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    rent = read_table(spark, source, "rent_listings_raw")
    n = rent.count() // 2
    start = dt.datetime(2025, 1, 31, 0, 0, 0)
    hot = []
    for i in range(n):
        seen = start + dt.timedelta(minutes=37 * i)
        price = str(1_000_000 + (i % 7) * 25_000) if i % 11 else "N/A"
        stamp = (seen.date() + dt.timedelta(days=(i % 3))).strftime("%Y%m%d")
        hot.append(("Lekki Phase 1, Lekki, Lagos", "Available", "2", "2", "3", "Flat / Apartment", None, None, None,
                    None, "40 sqm", price, "NGN", "https://h.example/property/hot/1",
                    f"for_rent_listings{stamp}_1_20.csv", seen))
    copies = [hot[0]] * (n // 4)
    skewed = rent.unionByName(spark.createDataFrame(hot + copies, RAW_SCHEMA))
    skewed.coalesce(1).write.parquet(os.path.join(folder, "rent_dir"))
    part = [f for f in os.listdir(os.path.join(folder, "rent_dir")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(folder, "rent_dir", part), f"{folder}/rent_listings_raw.parquet")
    return folder


@pytest.mark.parametrize("name", ["classify_lga", "property_metrics", "neighborhood_price_analysis",
                                  "district_rule_coverage"])
def test_marts_with_hot_location(spark, skewed_folder, name):
    result = getattr(marts, name)(spark, skewed_folder)
    cols, expected = rows_of_duck(duck_connection(skewed_folder), getattr(marts_sql, name.upper() + "_SQL"))
    assert_same_bag(rows_of_spark(result), expected, abs_tol=0.011, label=name)


def test_hot_url_history_is_long(spark, skewed_folder):
    rows = read_table(spark, skewed_folder, "rent_listings_raw")
    hot = rows.filter(F.col("listing_url") == "https://h.example/property/hot/1").count()
    assert hot * 3 >= rows.count()
