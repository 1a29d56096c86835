"""Small worked examples of the staging rules and the fact tables, computed by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelens.functions.rules import KeywordRule, first_match_label, load_rules
from estatelens.operators import marts
from estatelens.operators.cohort import residential_cohort
from estatelens.operators.staging import quarantined_listings, stage_listings
from estatelens.schemas import RAW_SCHEMA, STAGED_SCHEMA
from estatelens.tables import read_table


@pytest.fixture(scope="module")
def lga_rules(spark, data_root):
    return load_rules(read_table(spark, f"{data_root}/odd", "area_rules"), "lga")


def _raw(spark, rows):
    """Raw rows from (location, property_type, price, total_area) with the other fields filled in."""
    full = [(loc, "Available", "2", "2", "3", ptype, None, None, None, area, None, price, "NGN",
             f"https://h.example/property/{i}", "for_rent_listings20261231_1_20.csv", None)
            for i, (loc, ptype, price, area) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_district_rules_by_order_not_position(spark, lga_rules):
    cases = {
        "Ibeju Lekki, Lagos": "Eti-Osa",
        "Ibeju, Lagos": "Ibeju-Lekki",
        "Ogba, Ikeja, Lagos": "Ikeja",
        "Ketu, Ikosi, Lagos": "Epe",
        "Ojota, LAGOS": "Kosofe",
        "Independence Road, Lagos": "Epe",
        "Nowhere, Lagos": None,
        "Ikọyi, Lagos": None,
    }
    staged = stage_listings(_raw(spark, [(loc, "House", "100000", None) for loc in cases]), lga_rules, "rent")
    got = {r.location: r.lga for r in staged.collect()}
    assert got == cases


def test_staging_filters_and_numbers(spark, lga_rules):
    rows = [
        ("Isheri, Ogun", "House", "100000", None),
        ("Yaba, Lagos", "House", "N/A", None),
        ("Yaba, Lagos", "House", None, None),
        ("Yaba, Lagos", "Mixed-use Land", "100000", None),
        ("Yaba, Lagos", None, "100000", None),
        ("Yaba, Lagos", "House", "250000", "1,200 sqm"),
        ("Yaba, Lagos", "House", "250000", "2 acres"),
        ("Yaba, Lagos", "House", "250000", "500sqm"),
        ("Yaba, Lagos", "House", "1,000", None),
    ]
    raw = _raw(spark, rows)
    staged = {(r.price, r.total_area) for r in stage_listings(raw, lga_rules, "rent").collect()}
    assert staged == {(250000.0, 1200.0), (250000.0, 2.0)}
    bad = sorted(tuple(r.bad_columns) for r in quarantined_listings(raw, "rent").collect())
    assert bad == [("price",), ("total_area",)]


def test_fact_tables_worked_example(spark):
    staged = [
        ("rent", "House", 2, 100_000.0),
        ("rent", "House", 2, 300_000.0),
        ("rent", "Flat / Apartment", 2, 1_000_000.0),
        ("sale", "House", 3, 200_000_000.0),
        ("rent", "House", 3, 200_000_000.0),
        ("rent", "House", 4, 500_000.0),
    ]
    rows = [("Ikeja, Lagos", "Ikeja", None, bed, 1, 1, ptype, None, None, None, None, None, price, "NGN", feed)
            for feed, ptype, bed, price in staged]
    df = spark.createDataFrame(rows, STAGED_SCHEMA)
    cohort = residential_cohort(df.filter(F.col("listing_type") == "rent"), df.filter(F.col("listing_type") == "sale"))
    metrics = marts.property_metrics(cohort)
    hood = [tuple(r) for r in marts.neighborhood_price_analysis(metrics).collect()]
    assert hood == [("Ikeja", 600000.0, 200000000.0, 4)]
    types = {tuple(r) for r in marts.property_type_price_analysis(metrics).collect()}
    assert types == {("House", 200000.0, 200000000.0, 3), ("Flat / Apartment", 1000000.0, None, 1)}
    bedrooms = marts.bedroom_metrics(cohort)
    side = [tuple(r) for r in marts.bedroom_price_analysis(bedrooms).collect()]
    assert side == [("Ikeja", 2, 466666.67, None, 3), ("Ikeja", 3, None, 200000000.0, 1)]
    totals = {tuple(r) for r in marts.total_listings_by_bedrooms(bedrooms).collect()}
    assert totals == {(2, 3), (3, 1)}


def test_counts_with_a_line_break_or_beyond_bigint_are_quarantined(spark):
    from estatelens.operators.staging import quarantined_listings, stage_listings
    from estatelens.schemas import SCRAPED_COLUMNS

    good = dict.fromkeys(SCRAPED_COLUMNS) | {"location": "Yaba, Lagos", "property_type": "House", "price": "5"}
    rows = [good | {"bedrooms": v} for v in ("2", "2\n", "9" * 25)] + [good | {"price": "5\n"}]
    raw = spark.createDataFrame([tuple(r[c] for c in SCRAPED_COLUMNS) + ("f.csv",) for r in rows],
                                ", ".join(f"{c} string" for c in (*SCRAPED_COLUMNS, "source_file")))
    assert [r["bedrooms"] for r in stage_listings(raw, [], "rent").collect()] == [2]
    assert sorted(r["bad_columns"] for r in quarantined_listings(raw, "rent").collect()) == [
        ["bedrooms"], ["bedrooms"], ["price"]]


def test_a_thousand_rules_match_in_order(spark):
    rules = [KeywordRule(i, f"place {i:04d}", f"district {i}") for i in range(1000)]
    places = spark.createDataFrame([("Place 0999, Place 0500",), ("near PLACE 0998",), ("elsewhere",), (None,)],
                                   "location string")
    labels = [r[0] for r in places.select(first_match_label("location", rules)).collect()]
    assert labels == ["district 500", "district 998", None, None]
