"""Crawl bookkeeping against SQL, and extraction against pages rendered from known values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelens import session
from estatelens.functions.html import card_links, listing_fields
from estatelens.functions.rules import KeywordRule
from estatelens.operators import agents, crawl, extract
from estatelens.plans import crawl as crawl_plans
from estatelens.plans import crawl_sql
from estatelens.schemas import CRAWL_REQUEST_SCHEMA, CRAWLED_PAGE_SCHEMA
from estatelens.tables import read_table
from frames import assert_same_bag, duck_connection, rows_of_duck, rows_of_spark

SQL_QUERIES = ["page_manifest", "page_chunks", "skip_failed_pages", "crawl_health_report", "missing_index_pages"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql(spark, data_root, dataset, name):
    folder = f"{data_root}/{dataset}"
    result = getattr(crawl_plans, name)(spark, folder)
    cols, expected = rows_of_duck(duck_connection(folder), getattr(crawl_sql, name.upper() + "_SQL"))
    assert result.columns == cols
    assert_same_bag(rows_of_spark(result), expected, label=name)


def _requests(spark, rows):
    return spark.createDataFrame(rows, CRAWL_REQUEST_SCHEMA)


def test_chunks_worked_examples(spark):
    run = dt.date(2026, 12, 31)
    requests = _requests(spark, [
        (1, "http://t", "for_sale", "lagos", 1, 45, "a.b.csv", run),
        (2, "http://t", "for_rent", "lagos", 1, 1131, "big.csv", run),
        (3, "http://t", "for_rent", "lagos", 5, 1, "none.csv", run),
        (4, "http://t", "for_rent", "lagos", 1, 2, "test-file.csv", run),
    ])
    chunks = {(r.request_id, r.chunk_start): (r.chunk_end, r.file_name) for r in crawl.page_chunks(requests).collect()}
    assert chunks[(1, 1)] == (20, "a_1_20.csv")
    assert chunks[(1, 21)] == (40, "a_21_40.csv")
    assert chunks[(1, 41)] == (45, "a_41_45.csv")
    assert len([k for k in chunks if k[0] == 2]) == 57
    assert chunks[(2, 1121)] == (1131, "big_1121_1131.csv")
    assert not [k for k in chunks if k[0] == 3]
    assert chunks[(4, 1)] == (2, "test-file_1_2.csv")


def test_manifest_urls_are_plain_concatenation(spark):
    run = dt.date(2026, 12, 31)
    requests = _requests(spark, [(7, "http://t.example/", "for_rent", "lagos", 2, 3, "x.csv", run),
                                 (8, "http://t.example", "for_rent", "lagos", 3, 2, "y.csv", run)])
    urls = sorted(r.url for r in crawl.page_manifest(requests).collect())
    assert urls == ["http://t.example//for_rent/lagos?page=2", "http://t.example//for_rent/lagos?page=3"]


# Hand-worked extraction cases; the markup is made up for the test.
def test_address_edge_cases():
    assert listing_fields("<address> <i></i>&nbsp;Yaba, Lagos </address>")[0].strip() == "Yaba, Lagos"
    assert listing_fields("<p>no address</p>")[0] is None


def _cells_page(*cells):
    return "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"


def _extract(spark, htmls):
    pages = spark.createDataFrame([(f"u{i}", 200, h, dt.datetime(2026, 12, 31)) for i, h in enumerate(htmls)],
                                  CRAWLED_PAGE_SCHEMA)
    attrs = {r.url: r for r in extract.extract_attributes(pages).collect()}
    flags = {r.url: r for r in extract.extract_flags(pages).collect()}
    prices = {r.url: r for r in extract.extract_price_currency(pages).collect()}
    return attrs, flags, prices


def test_cell_rules(spark):
    pages = [
        _cells_page("<strong>Bedrooms:</strong> 2", "<strong>Bedrooms:</strong> 3"),
        _cells_page("Market Status: Sold: May"),
        _cells_page("Toilets: 4 Bedrooms: 2"),
        _cells_page("Type: House", "Title Type: Deed"),
        _cells_page("Furnishing: Unfurnished"),
        _cells_page("Servicing Type: Full"),
        _cells_page("bedrooms: 2"),
        "<table><tr><td>Bedrooms: 5<td>Bathrooms: 4</table>",
    ]
    attrs, flags, _ = _extract(spark, pages)
    assert attrs["u0"].bedrooms == "3"
    assert attrs["u1"].status == "Sold"
    assert attrs["u2"].bedrooms == "4 Bedrooms" and attrs["u2"].toilets is None
    assert attrs["u3"].property_type == "Deed"
    assert flags["u4"].is_furnished == "yes"
    assert attrs["u5"].property_type == "Full" and flags["u5"].is_serviced is None
    assert attrs["u6"].bedrooms is None
    assert attrs["u7"].bedrooms == "5" and attrs["u7"].bathrooms == "4"


def test_price_spans(spark):
    pages = [
        '<span class="price" itemprop="price" content="1000">$1000</span>',
        '<span class="price big" itemprop="price" content="1,000">x</span>'
        '<span class="price" itemprop="priceCurrency" content="USD">$</span>',
        '<span class="price" itemprop="price">no content</span>',
        '<span class="price" itemprop="price" content="">empty</span>',
    ]
    _, _, prices = _extract(spark, pages)
    assert (prices["u0"].price, prices["u0"].currency) == ("1000", "N/A")
    assert (prices["u1"].price, prices["u1"].currency) == ("1,000", "USD")
    assert prices["u2"].price == "N/A"
    assert prices["u3"].price == ""


def test_cards():
    card = ('<div class="row property-list"><div class="description hidden-xs">'
            '<a href="/agents/1">Agent</a> <a href="{href}">x</a></div></div>')
    page = ("<script>document.write('<div class=\"row property-list\">');</script>"
            + card.format(href="/p/1")
            + '<div class="row property-list"><div class="image"><a href="/p/9">i</a></div></div>'
            + card.format(href="/p/2") + card.format(href="/p/2"))
    assert card_links(page) == ["/p/1", "/p/2", "/p/2"]
    cut = card.format(href="/p/1") + '<div class="row property-list"><div class="description hidden-xs">' \
        '<a href="/agents/2">A</a> <a href="/p/3'
    assert card_links(cut) == ["/p/1"]


def _render(values: dict) -> str:
    """A detail page holding the given field values; absent values leave their element out."""
    parts = ["<html><head><script>var t='<td>Bedrooms: 9</td>';</script></head><body>"]
    if values.get("location") is not None:
        parts.append(f"<address> {values['location']} </address>")
    if values.get("price") is not None:
        parts.append(f'<span class="price" itemprop="price" content="{values["price"]}">p</span>')
    if values.get("currency") is not None:
        parts.append(f'<span class="price" itemprop="priceCurrency" content="{values["currency"]}">c</span>')
    parts.append("<table><tr>")
    labels = {"status": "Market Status:", "bedrooms": "Bedrooms:", "bathrooms": "Bathrooms:",
              "toilets": "Toilets:", "property_type": "Type:", "total_area": "Total Area:",
              "covered_area": "Covered Area:"}
    for field, label in labels.items():
        if values.get(field) is not None:
            parts.append(f"<td><strong>{label}</strong> {values[field]}</td>")
    for field, label in (("is_serviced", "Servicing Type:"), ("is_furnished", "Furnishing:"),
                         ("is_shared", "Sharing:")):
        if values.get(field) == "yes":
            parts.append(f"<td><strong>{label}</strong> whatever</td>")
    parts.append("</tr></table></body></html>")
    return "".join(parts)


def test_render_round_trip(spark, data_root):
    """Pages rendered from raw listings extract back to the same values."""
    raw = spark.read.parquet(f"{data_root}/odd/rent_listings_raw.parquet")
    sample = raw.filter(F.col("location").isNotNull() & ~F.col("location").contains("<")
                        & ~F.col("location").contains("&") & (F.trim(F.col("location")) == F.col("location")))
    rows = sample.limit(300).collect()
    values = []
    for r in rows:
        v = r.asDict()
        # A serviced flag rendered as "Servicing Type:" would be read as a type; skip those rows.
        if v.get("is_serviced") == "yes":
            v["is_serviced"] = None
        values.append(v)
    pages = spark.createDataFrame([(f"u{i}", 200, _render(v), dt.datetime(2026, 12, 31))
                                   for i, v in enumerate(values)], CRAWLED_PAGE_SCHEMA)
    records = {r.url: r.asDict() for r in extract.page_records(pages).collect()}
    for i, v in enumerate(values):
        got = records[f"u{i}"]
        for field in ("location", "status", "bedrooms", "bathrooms", "toilets", "total_area", "covered_area",
                      "is_furnished", "is_shared"):
            want = v[field]
            if isinstance(want, str):
                want = want.strip() or None
            assert got[field] == want, (field, v, got)
        assert got["price"] == (v["price"] if v["price"] is not None else "N/A") or v["price"] == ""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_resolve_paths_agree(spark, data_root, dataset):
    """The broadcast path and the shuffle path attach the same pages, repeated links included."""
    folder = f"{data_root}/{dataset}"
    requests = spark.read.schema(CRAWL_REQUEST_SCHEMA).parquet(f"{folder}/crawl_requests.parquet")
    pages = spark.read.schema(CRAWLED_PAGE_SCHEMA).parquet(f"{folder}/crawled_pages.parquet")
    links = crawl.extract_detail_links(requests, pages)
    broadcast = crawl.resolve_detail_pages(links, pages)
    shuffled = crawl.resolve_detail_pages(links, pages, broadcast_rows=0)
    plain = links.join(pages.select(F.col("url").alias("detail_url"), "status_code", "html"), "detail_url",
                       "left").select(*broadcast.columns)
    assert_same_bag(rows_of_spark(broadcast), rows_of_spark(plain))
    assert_same_bag(rows_of_spark(shuffled), rows_of_spark(plain))
    assert broadcast.count() == links.count()


def test_no_html_moves_however_many_links(spark, data_root, monkeypatch):
    monkeypatch.setattr(session, "SPREAD_BYTES", -1)  # as for a large page table
    folder = f"{data_root}/odd"
    requests, pages = read_table(spark, folder, "crawl_requests"), read_table(spark, folder, "crawled_pages")
    expected = rows_of_spark(crawl.listing_records(crawl.extract_detail_links(requests, pages), pages))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for slots in (crawl.URL_SLOTS, 40):  # with few slots most pages pass the first test, as with very many links
            monkeypatch.setattr(crawl, "URL_SLOTS", slots)
            records = crawl.listing_records(crawl.extract_detail_links(requests, pages), pages)
            plan = records._jdf.queryExecution().executedPlan().toString()
            moved = [line for line in plan.splitlines() if "Exchange" in line]
            details = records._jdf.queryExecution().explainString(
                spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            inputs = [part for part in details.split("\n\n") if "Exchange" in part.split("\n")[0]]
            assert moved and inputs and not any("html#" in part for part in inputs)
            assert_same_bag(rows_of_spark(records), expected)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_and_broken_links_of_hand_made_pages(spark):
    def card(number):
        return (f'<div class="row property-list"><div class="description hidden-xs"><a href="/agent/1">agent</a>'
                f'<a href="/property/{number}/x">x</a></div></div>')

    site = "http://a.example"
    day, before = dt.date(2026, 1, 31), dt.date(2025, 12, 31)
    requests = spark.createDataFrame(
        [(1, site, "for_rent", "lagos", 1, 3, "a.csv", day), (2, site, "for_rent", "lagos", 1, 1, "b.csv", day),
         (3, site, "for_sale", "lagos", 1, 1, "c.csv", before)], CRAWL_REQUEST_SCHEMA)
    pages = spark.createDataFrame(
        [(f"{site}/for_rent/lagos?page=1", 200, card(1) + card(1) + card(2)), (f"{site}/for_rent/lagos?page=2", 200, card(1) + card(3)),
         (f"{site}/for_rent/lagos?page=3", 500, card(3)), (f"{site}/for_sale/lagos?page=1", 200, card(4) + card(4)),
         (f"{site}/property/1/x", 200, "<p>one</p>"), (f"{site}/property/2/x", 404, "<p>gone</p>"),
         (f"{site}/property/3/x", None, None)], "url string, status_code int, html string")
    repeated = crawl.repeated_card_links(requests, pages)
    assert [tuple(r) for r in repeated.collect()] == [(f"{site}/property/1/x", 3, 2)]
    assert [tuple(r) for r in crawl.repeated_card_links(requests, pages, "2025-12-31").collect()] == [
        (f"{site}/property/4/x", 2, 1)]
    broken = crawl.broken_detail_links(crawl.extract_detail_links(requests, pages), pages)
    assert sorted((r["request_id"], r["page"], r["pos"], r["detail_url"][-3], r["status_code"]) for r in broken.collect()) == [
        (1, 1, 3, "2", 404), (1, 2, 2, "3", None), (2, 1, 3, "2", 404), (3, 1, 1, "4", None), (3, 1, 2, "4", None)]


def test_agent_shares_of_hand_made_pages(spark):
    def card(agent, number):
        first = "" if agent is None else f'<a href="/agent/{agent}">agent</a>'
        return (f'<div class="row property-list"><div class="description hidden-xs">{first}'
                f'<a href="/property/{number}/x">x</a></div></div>')

    site, day = "http://a.example", dt.date(2026, 1, 31)
    requests = spark.createDataFrame(
        [(1, site, "for_rent", "lagos", 1, 2, "a.csv", day), (2, site, "for_rent", "lagos", 1, 1, "b.csv", day),
         (3, site, "for_sale", "lagos", 1, 1, "c.csv", day), (4, site, "wanted", "lagos", 1, 1, "d.csv", day)],
        CRAWL_REQUEST_SCHEMA)
    homes = {1: ("Lekki", "100"), 2: ("Ikeja", "400"), 3: ("Lekki", "call"), 4: ("Nowhere", "7.5")}
    pages = spark.createDataFrame(
        [(f"{site}/for_rent/lagos?page=1", 200, card("a", 1) + card("a", 1) + card("b", 1) + card(None, 9)),
         (f"{site}/for_rent/lagos?page=2", 200, card("a", 2) + card("a", 3) + card("a", 5)),
         (f"{site}/for_sale/lagos?page=1", 200, card("a", 4)), (f"{site}/wanted/lagos?page=1", 200, card("a", 4))]
        + [(f"{site}/property/{n}/x", 200, _render({"location": place, "price": price}))
           for n, (place, price) in homes.items()], "url string, status_code int, html string")
    rules = [KeywordRule(1, "lekki", "Eti-Osa"), KeywordRule(2, "ikeja", "Ikeja")]
    found = agents.agent_market_share(requests, pages, rules).collect()
    assert sorted(map(tuple, found)) == [("rent", "/agent/a", 4, 1.0, 2, 250.0), ("rent", "/agent/b", 1, 0.25, 1, 100.0),
                                         ("sale", "/agent/a", 1, 1.0, 0, 7.5)]
    assert agents.agent_market_share(requests, pages.limit(0), rules).count() == 0


def test_cells_are_labelled_once_for_all_fields(spark):
    pages = spark.createDataFrame([], CRAWLED_PAGE_SCHEMA)
    plan = extract.page_records(pages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Market Status:") == 1
