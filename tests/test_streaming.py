"""Streaming jobs and the resumable upsert: stop part-way, resume, and compare with batch results."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from estatelens.functions.rules import load_rules
from estatelens.operators.extract import page_records
from estatelens.operators.history import earliest_per_url, latest_per_url, merge_current, tagged
from estatelens.operators.staging import quarantined_listings, stage_listings
from estatelens.plans import upsert
from estatelens.plans.upsert import CurrentListings
from estatelens.schemas import RAW_COLUMNS, RAW_SCHEMA
from estatelens.sinks.tables import ensure_database
from estatelens.streaming import jobs
from estatelens.tables import read_raw, read_table
from frames import assert_same_bag, rows_of_spark

FILES = 4


def _slices(df, col, files=FILES):
    """``df`` cut into ``files`` slices in ascending ``col`` order (by rank, ties kept together)."""
    ordered = df.withColumn("_k", F.dense_rank().over(Window.orderBy(col)))
    top = ordered.agg(F.max("_k")).collect()[0][0] or 1
    return [ordered.filter((F.col("_k") > top * i // files) & (F.col("_k") <= top * (i + 1) // files)).drop("_k")
            for i in range(files)]


def _land(parts, folder, upto):
    for part in parts[:upto]:
        part.coalesce(1).write.mode("append").parquet(folder)


def test_page_extraction_resumes(spark, data_root, scratch_dir):
    pages = read_table(spark, f"{data_root}/odd", "crawled_pages")
    parts = _slices(pages, "fetched_at")
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    _land(parts, landing, 2)
    jobs.extract_pages_incrementally(spark, landing, out, ck)
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(landing)
    got = jobs.extract_pages_incrementally(spark, landing, out, ck)
    detail = pages.filter(F.col("url").contains("/property/") & (F.col("status_code") < 400)
                          & F.col("html").isNotNull())
    want = page_records(detail, keep=("fetched_at",)).select(*got.columns)
    assert_same_bag(rows_of_spark(got), rows_of_spark(want))
    assert got.count() == got.select("url").distinct().count()


def test_stage_stream_resumes_with_quarantine(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    raw = read_raw(spark, folder, "sale")
    rules = load_rules(read_table(spark, folder, "area_rules"), "lga")
    parts = _slices(raw, "scraped_at")
    landing = os.path.join(scratch_dir, "landing")
    args = (rules, "sale", os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "bad"),
            os.path.join(scratch_dir, "ck"))
    _land(parts, landing, 1)
    jobs.stage_stream(spark, landing, *args)
    for part in parts[1:]:
        part.coalesce(1).write.mode("append").parquet(landing)
    got = jobs.stage_stream(spark, landing, *args)
    assert_same_bag(rows_of_spark(got), rows_of_spark(stage_listings(raw, rules, "sale")))
    bad = spark.read.parquet(os.path.join(scratch_dir, "bad"))
    assert_same_bag(rows_of_spark(bad), rows_of_spark(quarantined_listings(raw, "sale")))


def _two_landings(spark, folder, scratch_dir, upto):
    out = []
    for feed in ("rent", "sale"):
        parts = _slices(read_raw(spark, folder, feed), "scraped_at")
        path = os.path.join(scratch_dir, feed)
        _land(parts, path, upto)
        out.append((parts, path))
    return out


def _finish(landings, upto):
    for parts, path in landings:
        for part in parts[upto:]:
            part.coalesce(1).write.mode("append").parquet(path)


def test_counts_and_dedupe_streams_resume(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    rules = load_rules(read_table(spark, folder, "area_rules"), "lga")
    landings = _two_landings(spark, folder, scratch_dir, 2)
    (_, rent), (_, sale) = landings
    def d(name):
        return os.path.join(scratch_dir, name)
    jobs.listing_counts_stream(spark, rent, sale, rules, d("counts"), d("ck1"))
    jobs.dedupe_by_url_stream(spark, rent, sale, d("dedupe"), d("ck3"))
    _finish(landings, 2)
    counts = jobs.listing_counts_stream(spark, rent, sale, rules, d("counts"), d("ck1"))
    firsts = jobs.dedupe_by_url_stream(spark, rent, sale, d("dedupe"), d("ck3"))

    raw_rent, raw_sale = read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale")
    staged = stage_listings(raw_rent, rules, "rent").unionByName(stage_listings(raw_sale, rules, "sale"))
    want_counts = staged.groupBy("lga", "listing_type").agg(F.count(F.lit(1)).alias("listings"))
    assert_same_bag(rows_of_spark(counts), rows_of_spark(want_counts))

    rows = tagged(raw_rent, raw_sale)
    assert_same_bag(rows_of_spark(firsts), rows_of_spark(earliest_per_url(rows)))


def test_upsert_resumes_and_equals_all_at_once(spark, data_root):
    rows = tagged(read_raw(spark, f"{data_root}/odd", "rent"), read_raw(spark, f"{data_root}/odd", "sale"))
    database = f"upsert_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database)
    store = CurrentListings(spark, f"{database}.current_listings", buckets=5)
    days = sorted(r[0] for r in rows.select("run_date").distinct().collect())
    store.apply_all(rows.filter(F.col("run_date") <= days[2]))
    assert store.applied() == [f"{day:%Y%m%d}" for day in days[:3]]
    resumed = CurrentListings(spark, f"{database}.current_listings", buckets=5).apply_all(rows)
    assert store.applied() == [f"{day:%Y%m%d}" for day in days]
    want = latest_per_url(rows)
    assert_same_bag(rows_of_spark(resumed), rows_of_spark(want.select(*resumed.columns)))
    files = set(store.current().inputFiles())
    assert set(store.apply_all(rows).inputFiles()) == files  # applied runs write nothing
    # A run of one listing rewrites one bucket; merging it again, as after a stop, changes nothing.
    url = want.select("listing_url").first()[0]
    one = latest_per_url(rows.filter(F.col("listing_url") == url))
    for _ in range(2):
        store.merge(one)
        kept = files & set(store.current().inputFiles())
        assert 0 < len(kept) < len(files) and store.current().count() == want.count()


def test_a_merge_shuffles_listings_once_and_each_task_writes_one_bucket(spark, data_root, monkeypatch):
    rows = tagged(read_raw(spark, f"{data_root}/odd", "rent"), read_raw(spark, f"{data_root}/odd", "sale"))
    # Made-up edges: an empty URL, and one listing whose values are all missing.
    edges = spark.createDataFrame([{"listing_url": url, "source_file": "x.csv", "scraped_at": dt.datetime(2026, 1, 1)}
                                   for url in ("", "http://a.example/1", None)], RAW_SCHEMA)
    rows = rows.unionByName(tagged(edges.limit(0), edges))
    middle = dt.datetime(2026, 1, 1)
    older, newer = (latest_per_url(rows.filter(part)).localCheckpoint()
                    for part in (F.col("scraped_at") <= middle, F.col("scraped_at") > middle))
    merged = merge_current(older, newer, buckets=3, slices=2)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    tasks = merged.groupBy(F.spark_partition_id()).agg(F.countDistinct("bucket")).collect()
    assert len(tasks) == 6 and {r[1] for r in tasks} == {1}
    want = rows_of_spark(latest_per_url(rows))
    assert_same_bag(rows_of_spark(merged.drop("bucket")), want)

    monkeypatch.setattr(upsert, "PART_ROWS", 100)  # so that even these buckets are cut
    ensure_database(spark, "upsert_once")
    store = CurrentListings(spark, "upsert_once.current_listings", buckets=3)
    for some in (older, newer, newer):
        store.merge(some)
        assert len(store.current().inputFiles()) > 3
    assert_same_bag(rows_of_spark(store.current()), want)


def test_each_day_closes_once_and_the_last_ones_at_the_end(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    rows = tagged(read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale")).cache()
    lateness = jobs.longest_delay(rows)
    assert lateness.days >= 31  # late rows come with the run after their own
    days = sorted(r[0] for r in rows.select("run_date").distinct().collect())
    landings = [f"{scratch_dir}/{feed}" for feed in ("rent", "sale")]

    def land(some_days):
        for day in some_days:
            for landing in landings:
                rows.filter((F.col("listing_type") == landing.rsplit("/", 1)[1]) & (F.col("run_date") == day)).select(
                    *RAW_COLUMNS).write.mode("append").parquet(landing)

    def counted():
        return rows_of_spark(jobs.daily_scrape_counts_stream(
            spark, *landings, f"{scratch_dir}/days", f"{scratch_dir}/checkpoint", lateness, files_per_batch=3))

    land(days[:9])
    early = counted()
    land(days[9:])
    late = counted()
    for landing in landings:
        jobs.end_landing(spark, landing)
    final = counted()
    assert 0 < len(early) < len(late) < len(final) and set(early) < set(late) < set(final)
    want = rows.groupBy("listing_type", F.to_date("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("run_date") > F.to_date("scraped_at")).alias("late_rows"))
    assert_same_bag(final, rows_of_spark(want))
    assert_same_bag(counted(), final)
