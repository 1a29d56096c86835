"""The ingest and refresh pipelines against the jobs they compose."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from estatelens.functions.rules import load_rules
from estatelens.operators import crawl
from estatelens.operators import marts as marts_of
from estatelens.operators.cohort import residential_cohort
from estatelens.operators.staging import stage_listings
from estatelens.operators.staging_view import staging_statement
from estatelens.plans import marts, pipelines
from estatelens.schemas import SCRAPED_COLUMNS
from estatelens.sinks.tables import ensure_database, publish_stored_view, replace_table
from estatelens.tables import read_table
from frames import assert_same_bag, rows_of_spark


def test_ingest_matches_records_and_chunks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    requests = read_table(spark, folder, "crawl_requests")
    pages = read_table(spark, folder, "crawled_pages")
    ensure_database(spark, "ingest_case")
    result = pipelines.ingest_feed(spark, requests, pages, "sale", "ingest_case.sale_listings_raw")
    day = pipelines.latest_run_date(requests)
    chosen = requests.filter((F.col("category") == "for_sale") & (F.col("run_date") == F.lit(day)))
    expected = crawl.listing_records(crawl.extract_detail_links(chosen, pages), pages)
    got = result.records
    assert_same_bag(rows_of_spark(got.drop("chunk_file")), rows_of_spark(expected))
    chunks = crawl.page_chunks(chosen).collect()
    for r in got.select("request_id", "page", "chunk_file").distinct().collect():
        match = [c for c in chunks if c.request_id == r.request_id and c.chunk_start <= r.page <= c.chunk_end]
        assert len(match) == 1 and match[0].file_name == r.chunk_file
    assert sorted(result.files) == sorted(r.chunk_file for r in got.select("chunk_file").distinct().collect())
    assert all(os.path.exists(os.path.join(result.csv_folder, f)) for f in result.files)
    table = spark.table("ingest_case.sale_listings_raw")
    assert_same_bag(rows_of_spark(table.select(*SCRAPED_COLUMNS)), rows_of_spark(got.select(*SCRAPED_COLUMNS)))
    assert result.skipped_index_pages > 0 and result.unresolved_links > 0
    again = pipelines.ingest_feed(spark, requests, pages, "sale", "ingest_case.sale_listings_raw")
    assert again.files == result.files
    assert_same_bag(rows_of_spark(spark.table("ingest_case.sale_listings_raw")), rows_of_spark(table))


def test_refresh_matches_models_and_sums(spark, data_root):
    folder = f"{data_root}/odd"
    rules = load_rules(read_table(spark, folder, "area_rules"), "lga")
    counts = {r.model: r.row_count for r in pipelines.refresh_marts(
        spark, read_table(spark, folder, "rent_listings_raw"), read_table(spark, folder, "sale_listings_raw"),
        rules, "refresh_case", require_same_latest_run=False).collect()}
    cohort_size = marts.residential_cohort(spark, folder).count()
    assert counts["stg_rental_listings"] == marts.stage_rent_listings(spark, folder).count()
    assert counts["stg_sale_listings"] == marts.stage_sale_listings(spark, folder).count()
    pairs = {
        "int_property_metrics": marts.property_metrics,
        "int_bedroom_bathroom_analysis": marts.bedroom_metrics,
        "fct_neighborhood_price_analysis": marts.neighborhood_price_analysis,
        "fct_property_type_analysis": marts.property_type_price_analysis,
        "fct_bedroom_price_analysis": marts.bedroom_price_analysis,
        "fct_total_listings": marts.total_listings_by_bedrooms,
    }
    for model, job in pairs.items():
        table = spark.table(f"refresh_case.{model}")
        assert counts[model] == table.count()
        assert_same_bag(rows_of_spark(table), rows_of_spark(job(spark, folder)), abs_tol=0.011, label=model)
    for model, col in (("int_property_metrics", "listing_count"), ("int_bedroom_bathroom_analysis", "listing_count"),
                       ("fct_neighborhood_price_analysis", "num_listings"),
                       ("fct_property_type_analysis", "num_listings"), ("fct_bedroom_price_analysis", "num_listings"),
                       ("fct_total_listings", "total_listings")):
        assert spark.table(f"refresh_case.{model}").agg(F.sum(col)).collect()[0][0] == cohort_size
    before = rows_of_spark(spark.table("refresh_case.fct_neighborhood_price_analysis"))
    for feed in ("rent", "sale"):
        replace_table(read_table(spark, folder, f"{feed}_listings_raw"), f"refresh_case.{feed}_raw")
    again = pipelines.refresh_from_tables(spark, "refresh_case.rent_raw", "refresh_case.sale_raw", rules, "refresh_case",
                                          require_same_latest_run=False)
    assert {r.model: r.row_count for r in again.collect()} == counts
    assert_same_bag(rows_of_spark(spark.table("refresh_case.fct_neighborhood_price_analysis")), before)
    assert spark.table("stg_rental_listings").count() == counts["stg_rental_listings"]


def test_ingest_loads_every_file_and_empties_the_table_without_any(spark):
    import datetime as dt

    card = ('<div class="row property-list"><div class="description hidden-xs"><a href="/property/{0}/x">x</a></div></div>')
    stored = "request_id long, base_url string, category string, city string, start_page int, end_page int, " \
             "file_name string, run_date date"
    day = dt.date(2026, 1, 31)
    requests = spark.createDataFrame(
        [(1, "http://a.example", "for_rent", "lagos", 1, 1, "for_rent_listings20260131.csv", day),
         (2, "http://a.example", "for_rent", "lagos", 2, 2, "for_rent_listings_retry.csv", day)], stored)
    pages = spark.createDataFrame(
        [("http://a.example/for_rent/lagos?page=1", 200, card.format(1)),
         ("http://a.example/for_rent/lagos?page=2", 200, card.format(2) + card.format(3)),
         ("http://a.example/property/1/x", 200, "<address>Yaba, Lagos</address>"),
         ("http://a.example/property/2/x", 404, "<p>gone</p>")], "url string, status_code int, html string")
    ensure_database(spark, "ingest_names")
    table = "ingest_names.rent_listings_raw"
    result = pipelines.ingest_feed(spark, requests, pages, "rent", table)
    assert len(result.files) == 2 and spark.table(table).count() == 3 and result.unresolved_links == 1
    empty = pipelines.ingest_feed(spark, requests, pages.limit(0), "rent", table)
    assert empty.files == [] and spark.table(table).count() == 0


def test_daily_run_feeds_the_models_from_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rules = load_rules(read_table(spark, folder, "area_rules"), "lga")
    requests, pages = read_table(spark, folder, "crawl_requests"), read_table(spark, folder, "crawled_pages")
    pipelines.ingest_and_refresh(spark, requests, pages, rules, "day_raw", "day_marts")
    raw = {feed: spark.table(f"day_raw.{feed}_listings_raw") for feed in ("rent", "sale")}
    for feed, raw_table in raw.items():
        records = pipelines.ingest_feed(spark, requests, pages, feed, f"day_raw.{feed}_again").records
        assert_same_bag(rows_of_spark(raw_table.select(*SCRAPED_COLUMNS)), rows_of_spark(records.select(*SCRAPED_COLUMNS)))
    staged = {feed: stage_listings(raw_table, rules, feed) for feed, raw_table in raw.items()}
    cohort = residential_cohort(staged["rent"], staged["sale"])
    prices = spark.table("day_marts.fct_neighborhood_price_analysis")
    assert_same_bag(rows_of_spark(prices), rows_of_spark(marts_of.neighborhood_price_analysis(
        marts_of.property_metrics(cohort))), abs_tol=0.011)
    assert spark.table("day_marts.fct_total_listings").agg(F.sum("total_listings")).first()[0] == \
        prices.agg(F.sum("num_listings")).first()[0] > 0
    before = {name: rows_of_spark(spark.table(f"day_marts.{name}")) for name in pipelines.MODELS}
    pipelines.ingest_and_refresh(spark, requests, pages, rules, "day_raw", "day_marts")
    for name, rows in before.items():
        assert_same_bag(rows_of_spark(spark.table(f"day_marts.{name}")), rows, label=name)
    # A feed without records has an empty table, and the other one still reaches the models.
    pipelines.ingest_and_refresh(spark, requests.filter("category = 'for_sale'"), pages, rules, "day_raw", "day_marts")
    assert spark.table("day_raw.rent_listings_raw").count() == 0
    assert spark.table("day_marts.stg_rental_listings").count() == 0
    assert spark.table("day_marts.fct_total_listings").count() > 0


def test_daily_run_parses_both_feeds_together_with_the_records_of_each(spark, monkeypatch):
    import datetime as dt

    day = dt.date(2026, 1, 31)
    card = '<div class="row property-list"><div class="description hidden-xs"><a href="/property/{0}/x">x</a></div></div>'
    # Made-up crawl: a page linked by both feeds, a request that occurs twice, one without category, and pages that
    # failed, are missing or are stored twice.
    requests = spark.createDataFrame(
        [(1, "http://a.example", "for_rent", "lagos", 1, 3, "rent.csv", day),
         (2, "http://a.example", "for_sale", "lagos", 1, 2, "sale.csv", day),
         (2, "http://a.example", "for_sale", "lagos", 1, 2, "sale.csv", day),
         (3, "http://a.example", None, "lagos", 1, 1, "none.csv", day),
         (4, "http://a.example", "for_sale", "lagos", 1, 1, "older.csv", dt.date(2026, 1, 1))],
        "request_id long, base_url string, category string, city string, start_page int, end_page int, "
        "file_name string, run_date date")
    pages = spark.createDataFrame(
        [("http://a.example/for_rent/lagos?page=1", 200, card.format(1) + card.format(2)),
         ("http://a.example/for_rent/lagos?page=2", 500, card.format(3)),
         ("http://a.example/for_sale/lagos?page=1", 200, card.format(1) + card.format(4) + card.format(5)),
         ("http://a.example/for_sale/lagos?page=2", 200, "<p>no cards</p>"),
         ("http://a.example/property/1/x", 200, "<address>Yaba, Lagos</address>"),
         ("http://a.example/property/4/x", 200, None),
         ("http://a.example/property/5/x", 200, "<address>Ikeja, Lagos</address>"),
         ("http://a.example/property/5/x", 200, "<address>Ikeja, Lagos</address>"),
         (None, 200, "<address>Lekki, Lagos</address>")], "url string, status_code int, html string")
    parsed_for = []
    parse = crawl.listing_records
    monkeypatch.setattr(crawl, "listing_records", lambda *args, **more: parsed_for.append(args) or parse(*args, **more))
    ensure_database(spark, "both_raw")
    both = pipelines.parse_run(spark, requests, pages, ["rent", "sale"], day)
    assert len(parsed_for) == 1
    for feed, skipped, unresolved, rows in (("rent", 2, 1, 2), ("sale", 0, 0, 8)):
        together = pipelines.ingest_feed(spark, requests, pages, feed, f"both_raw.{feed}", day, parsed=both)
        alone = pipelines.ingest_feed(spark, requests, pages, feed, f"both_raw.{feed}_alone", day)
        assert_same_bag(rows_of_spark(together.records), rows_of_spark(alone.records))
        assert together.records.dtypes == alone.records.dtypes and together.files == alone.files
        assert spark.table(f"both_raw.{feed}").count() == rows
        for result in (together, alone):
            assert (result.skipped_index_pages, result.unresolved_links) == (skipped, unresolved)
    parsed_for.clear()
    pipelines.ingest_and_refresh(spark, requests, pages, [], "both_raw", "both_marts")
    assert len(parsed_for) == 1


def test_staging_views_serve_other_sessions_and_follow_their_table(spark, data_root):
    folder = f"{data_root}/odd"
    rules = load_rules(read_table(spark, folder, "area_rules"), "lga")
    ensure_database(spark, "view_case")
    # Made-up rows at the edges of the rules, beside the stored ones.
    edge = dict.fromkeys(SCRAPED_COLUMNS) | {"location": "LAGOS 'x'\\", "property_type": "House", "price": "5"}
    edges = [edge | more for more in ({}, {"price": None}, {"price": "5\n"}, {"bedrooms": "2.5"}, {"bedrooms": "9" * 30},
                                      {"total_area": "1,200 sqm"}, {"covered_area": " 5"}, {"property_type": None},
                                      {"property_type": "Land"}, {"location": None}, {"price": "N/A"}, {"price": "-1.50"})]
    for feed in ("rent", "sale"):
        raw = read_table(spark, folder, f"{feed}_listings_raw").select(*SCRAPED_COLUMNS)
        raw = raw.unionByName(spark.createDataFrame(edges, raw.schema))
        table = f"view_case.{feed}_raw"
        for rows in (raw.limit(5), raw):
            replace_table(rows, table)
            publish_stored_view(spark, f"view_case.staged_{feed}", staging_statement(table, rules, feed))
        view = spark.newSession().table(f"view_case.staged_{feed}")
        expected = stage_listings(raw, rules, feed)
        assert view.dtypes == expected.dtypes
        assert_same_bag(rows_of_spark(view), rows_of_spark(expected))
