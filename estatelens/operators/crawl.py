"""Crawl bookkeeping over stored pages: which index pages were asked for, which
were fetched well, which listing links they hold and which detail pages those
links resolve to.

Crawl requests are a handful of rows; the page store is the big table. The
manifest of requested pages is broadcast to the page scan only when its size,
computed exactly from the requests, is under a limit; otherwise the join is
an ordinary shuffle join. HTML is parsed where it is stored and only small
records move in joins, except where a result itself carries the html.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import name_stem
from estatelens.operators.extract import card_hrefs, page_records, unresolved_record
from estatelens.schemas import SCRAPED_COLUMNS
from estatelens.session import ship_library, spread_for_python, work_root

DEFAULT_CHUNK_SIZE = 20
# Largest manifest, in rows, joined to the page store by broadcast.
MANIFEST_BROADCAST_ROWS = 2_000_000
# Bits of the table that tells wanted pages from others; 2**28 bits are 32 MB.
URL_SLOTS = 1 << 28


def _page_count(requests: DataFrame) -> Column:
    return F.greatest(F.col("end_page") - F.col("start_page") + 1, F.lit(0))


def manifest_rows(requests: DataFrame) -> int:
    """Exact number of manifest rows, from the requests alone."""
    total = requests.agg(F.sum(_page_count(requests)).alias("n")).collect()[0]["n"]
    return int(total or 0)


def page_url(base_url: Column, category: Column, city: Column, page: Column) -> Column:
    """``{base_url}/{category}/{city}?page={page}``, concatenated as written."""
    return F.concat(base_url, F.lit("/"), category, F.lit("/"), city, F.lit("?page="), page.cast("string"))


def requested_pages(requests: DataFrame) -> DataFrame:
    """One row per request and requested page, with the request's base_url and run_date."""
    pages = F.when(F.col("start_page") <= F.col("end_page"), F.sequence(F.col("start_page"), F.col("end_page")))
    exploded = requests.select("request_id", "base_url", "category", "city", "run_date", "start_page", "end_page",
                               "file_name", F.explode(pages).alias("page"))
    return exploded.withColumn("url", page_url(F.col("base_url"), F.col("category"), F.col("city"), F.col("page")))


def page_manifest(requests: DataFrame) -> DataFrame:
    return requested_pages(requests).select("request_id", "category", F.col("page").cast("int"), "url")


def page_chunks(requests: DataFrame, size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Each request's page range cut into chunks of ``size`` pages, with the chunk's CSV name."""
    if size < 1:
        raise ValueError("chunk size must be positive")
    starts = F.when(F.col("start_page") <= F.col("end_page"),
                    F.sequence(F.col("start_page"), F.col("end_page"), F.lit(size)))
    chunks = requests.select("request_id", "end_page", "file_name", F.explode(starts).alias("chunk_start"))
    chunk_end = F.least(F.col("chunk_start") + F.lit(size - 1), F.col("end_page"))
    return chunks.select(
        "request_id",
        F.col("chunk_start").cast("int"),
        chunk_end.cast("int").alias("chunk_end"),
        F.concat(name_stem(F.col("file_name")), F.lit("_"), F.col("chunk_start").cast("string"), F.lit("_"),
                 chunk_end.cast("string"), F.lit(".csv")).alias("file_name"))


def _sized(manifest: DataFrame, rows: int | None) -> DataFrame:
    return F.broadcast(manifest) if rows is not None and rows <= MANIFEST_BROADCAST_ROWS else manifest


def pages_likely_among(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """The pages whose ``url`` is in the column ``url`` of ``urls``, and a few others.

    The html is tested where it is stored and never moves. The wanted URLs
    are hashed into a table of ``URL_SLOTS`` bits, whose size, and so that of
    its broadcast, does not grow with their number. The more there are, the
    more other pages pass, so join the results with ``urls`` afterwards.
    """
    slot = F.pmod(F.xxhash64("url"), F.lit(URL_SLOTS)) + 1
    bits = urls.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    position = F.bitmap_bit_position(slot)
    byte = F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (position % 8).cast("int")) == 1
    return pages.join(F.broadcast(bits), (F.col("bucket") == F.bitmap_bucket_number(slot)) & is_set, "left_semi")


def is_fetched_well() -> Column:
    return F.col("status_code").isNotNull() & (F.col("status_code") < 400) & F.col("html").isNotNull()


def kept_index_pages(requests: DataFrame, pages: DataFrame, distinct_urls: bool = False) -> DataFrame:
    """Requested pages that are stored with a status below 400 and a body, with the body.

    With ``distinct_urls`` a page asked for by several requests is kept once;
    the manifest is de-duplicated before the join so no html is shuffled.
    """
    manifest = requested_pages(requests)
    if distinct_urls:
        manifest = manifest.select("url", "base_url").dropDuplicates(["url"])
    stored = pages.filter(is_fetched_well()).select("url", "status_code", "html")
    return _sized(manifest, manifest_rows(requests)).join(stored, "url", "inner")


def skip_failed_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    return kept_index_pages(requests, pages).select("request_id", F.col("page").cast("int"), "url", "status_code")


def _page_status(pages: DataFrame) -> DataFrame:
    return pages.select("url", "status_code", F.col("html").isNotNull().alias("has_html"))


def crawl_health_report(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per request: pages asked for, fetched well, failed and never stored."""
    manifest = _sized(requested_pages(requests).select("request_id", "url"), manifest_rows(requests))
    matched = manifest.join(_page_status(pages), "url", "left")
    stored = F.col("has_html").isNotNull()
    ok = stored & F.col("has_html") & F.col("status_code").isNotNull() & (F.col("status_code") < 400)
    counts = matched.groupBy("request_id").agg(
        F.count_if(ok).alias("pages_ok"),
        F.count_if(stored & ~ok).alias("pages_failed"),
        F.count_if(~stored).alias("pages_missing"))
    asked = requests.select("request_id", "category", "run_date", _page_count(requests).cast("bigint")
                            .alias("pages_requested"))
    joined = asked.join(counts, "request_id", "left")
    return joined.select("request_id", "category", "run_date", "pages_requested",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("pages_ok", "pages_failed", "pages_missing")])


def missing_index_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requested pages absent from the page store."""
    manifest = page_manifest(requests)
    return manifest.join(pages.select("url"), "url", "left_anti").select("request_id", "page", "url")


def chunk_file_of_page(size: int = DEFAULT_CHUNK_SIZE) -> Column:
    """The chunk file name of a page, from its request's range and file name (no join needed)."""
    start = F.col("start_page") + F.floor((F.col("page") - F.col("start_page")) / size) * size
    end = F.least(start + size - 1, F.col("end_page"))
    return F.concat(name_stem(F.col("file_name")), F.lit("_"), start.cast("bigint").cast("string"), F.lit("_"),
                    end.cast("bigint").cast("string"), F.lit(".csv"))


def requested_links(requests: DataFrame, pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each card of every kept index page of every request: (request_id, page, pos, detail_url, *keep).

    Requests of many runs ask for the same index URLs, while the store holds
    one page per URL. Each stored page is therefore parsed once, keeping only
    its list of card hrefs, and those small lists are joined back to every
    request that asked for the page.
    """
    spark = pages.sparkSession
    ship_library(spark)
    manifest = requested_pages(requests)
    stored = pages.filter(is_fetched_well()).select("url", "html")
    parsed = spread_for_python(pages_likely_among(stored, manifest.select("url")), basis=stored).select(
        "url", card_hrefs(F.col("html")).alias("hrefs"))
    joined = manifest.join(parsed, "url")
    carded = joined.select("request_id", "page", "base_url", *keep, F.posexplode("hrefs").alias("pos0", "href"))
    return carded.select("request_id", F.col("page").cast("int"), (F.col("pos0") + 1).cast("int").alias("pos"),
                         F.concat(F.col("base_url"), F.col("href")).alias("detail_url"), *keep)


def extract_detail_links(requests: DataFrame, pages: DataFrame) -> DataFrame:
    return requested_links(requests, pages)


# Largest link table, in rows, broadcast to the page store when attaching pages.
LINKS_BROADCAST_ROWS = 2_000_000
_RESOLVED = ("request_id", "page", "pos", "detail_url", "status_code", "html")


def resolve_detail_pages(links: DataFrame, pages: DataFrame,
                         broadcast_rows: int = LINKS_BROADCAST_ROWS) -> DataFrame:
    """Every link with the stored page of its URL (NULL status and html when not stored).

    The links are materialised (small records) and counted. Under
    ``broadcast_rows`` the page store streams through a broadcast of the
    links, so no html is shuffled; links without a stored page are added by
    an anti-join on URLs alone. Above it, the linked pages are shuffled to
    their links, each once, and no others.
    """
    work_root(links.sparkSession)
    links = links.checkpoint()
    stored = pages.select(F.col("url").alias("detail_url"), "status_code", "html")
    if links.count() > broadcast_rows:
        linked = pages_likely_among(pages, links.select(F.col("detail_url").alias("url")))
        return links.join(linked.withColumnRenamed("url", "detail_url"), "detail_url", "left").select(*_RESOLVED)
    matched = stored.join(F.broadcast(links), "detail_url").select(*_RESOLVED)
    unmatched = links.join(stored.select("detail_url"), "detail_url", "left_anti").select(
        "request_id", "page", "pos", "detail_url", F.lit(None).cast("int").alias("status_code"),
        F.lit(None).cast("string").alias("html"))
    return matched.unionByName(unmatched)


def broken_detail_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Links whose detail page is not stored, failed, or an HTTP error."""
    status = pages.select(F.col("url").alias("detail_url"), "status_code",
                          F.col("html").isNotNull().alias("has_html"))
    joined = links.join(status, "detail_url", "left")
    broken = (F.col("has_html").isNull() | ~F.col("has_html") | F.col("status_code").isNull()
              | (F.col("status_code") >= 400))
    return joined.filter(broken).select("request_id", "page", "pos", "detail_url", "status_code")


def listing_records(links: DataFrame, pages: DataFrame, keep: tuple[str, ...] = (),
                    key: tuple[str, ...] = ("request_id", "page", "pos")) -> DataFrame:
    """One 13-field record per link; links whose page cannot be read get ``N/A`` markers.

    The link's columns ``key`` stand before the record and ``keep`` behind it.

    Linked pages are parsed where they are stored, and only their records are joined with the links.
    """
    linked = pages_likely_among(pages, links.select(F.col("detail_url").alias("url")))
    records = page_records(linked).withColumnRenamed("url", "detail_url").withColumn("_found", F.lit(True))
    joined = links.join(records, "detail_url", "left")
    found = F.col("_found").isNotNull()
    cols = [F.when(found, F.col(c)).otherwise(missing).alias(c)
            for c, missing in zip(SCRAPED_COLUMNS, unresolved_record())]
    return joined.select(*key, *cols, *keep)


def repeated_card_links(requests: DataFrame, pages: DataFrame, run_date: str | None = None) -> DataFrame:
    """Detail links on more than one card across the distinct kept index pages of a run."""
    if run_date is None:
        chosen = requests.filter(F.col("run_date") == requests.agg(F.max("run_date")).collect()[0][0])
    else:
        chosen = requests.filter(F.col("run_date") == F.to_date(F.lit(run_date)))
    kept = spread_for_python(kept_index_pages(chosen, pages, distinct_urls=True), basis=pages)
    ship_library(pages.sparkSession)
    cards = kept.select("url", "base_url", F.explode(card_hrefs(F.col("html"))).alias("href"))
    links = cards.select("url", F.concat(F.col("base_url"), F.col("href")).alias("detail_url"))
    counted = links.groupBy("detail_url").agg(F.count(F.lit(1)).alias("times"),
                                              F.countDistinct("url").alias("pages"))
    return counted.filter(F.col("times") > 1)
