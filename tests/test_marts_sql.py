"""The reporting jobs equal their independent DuckDB statements on stored tables."""

from __future__ import annotations

import pytest

from estatelens.plans import marts, marts_sql
from frames import assert_same_bag, duck_connection, rows_of_duck, rows_of_spark

QUERIES = [
    "stage_rent_listings",
    "stage_sale_listings",
    "numeric_cast_quarantine",
    "residential_cohort",
    "property_metrics",
    "distinct_property_metrics",
    "bedroom_metrics",
    "neighborhood_price_analysis",
    "property_type_price_analysis",
    "bedroom_price_analysis",
    "total_listings_by_bedrooms",
    "classify_lga",
    "classify_neighborhood",
    "neighborhood_listing_prices",
    "unmatched_locations",
    "out_of_band_listings",
    "rent_sale_yield_by_lga",
    "price_per_sqm_by_lga",
    "furnished_premium_by_lga",
    "top_property_types_by_lga",
    "filter_funnel_counts",
    "currency_mix_by_feed",
    "raw_value_profile",
    "district_rule_coverage",
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    result = getattr(marts, name)(spark, folder)
    cols, expected = rows_of_duck(duck_connection(folder), getattr(marts_sql, name.upper() + "_SQL"))
    assert result.columns == cols
    # Rounded fact columns may differ by one cent on a half-cent tie.
    abs_tol = 0.011 if name.endswith("price_analysis") else 1e-6
    assert_same_bag(rows_of_spark(result), expected, abs_tol=abs_tol, label=name)
