"""Stored tables of past runs: the archive of landed files and the versions of every listing."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from estatelens.operators.history import tagged
from estatelens.plans import archive, history_sql, versions
from estatelens.schemas import RAW_SCHEMA, SCRAPED_COLUMNS
from estatelens.session import fresh_dir
from estatelens.sinks.files import write_named_csv
from estatelens.sinks.tables import ensure_database
from estatelens.tables import read_raw
from frames import assert_same_bag, duck_connection, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module")
def database(spark) -> str:
    name = f"runs_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name)
    return name


def _listing(url, price, day, file="a", second=0, location="Yaba, Lagos"):
    values = {"location": location, "price": price, "listing_url": url, "source_file": f"for_rent_listings{day}_{file}.csv",
              "scraped_at": dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(seconds=second)}
    return tuple(values.get(name) for name in RAW_SCHEMA.names)


def test_versions_match_their_statement(spark, data_root, database):
    folder = f"{data_root}/odd"
    rows = tagged(read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale"))
    table = f"{database}.versions_whole"
    found = rows_of_spark(versions.apply_runs(rows, table))
    columns, expected = rows_of_duck(duck_connection(folder), history_sql.LISTING_HISTORY_SQL)
    assert versions.read_history(spark, table).columns == columns
    assert_same_bag(found, expected)


def test_runs_applied_one_by_one_again_or_late_give_the_same_versions(spark, data_root, database):
    folder = f"{data_root}/sf0.001"
    rows = tagged(read_raw(spark, folder, "rent"), read_raw(spark, folder, "sale")).cache()
    expected = rows_of_spark(versions.apply_runs(rows, f"{database}.versions_at_once"))
    days = sorted(r[0] for r in rows.select("run_date").distinct().collect())
    table = f"{database}.versions_by_run"
    for day in days[:2] + days[3:6]:  # the third run is missing at first
        versions.apply_runs(rows.filter(F.col("run_date") == day), table)
    with pytest.raises(ValueError, match="late"):
        versions.apply_runs(rows.filter(F.col("run_date") == days[2]), table)
    assert_same_bag(rows_of_spark(versions.apply_runs(rows, table)), expected)
    files = spark.table(table).inputFiles()
    assert_same_bag(rows_of_spark(versions.apply_runs(rows, table)), expected)
    assert sorted(spark.table(table).inputFiles()) == sorted(files)  # nothing was written again


def test_a_version_starts_only_with_new_values(spark, database):
    listings = [_listing("u", "1", "20260131"), _listing("u", "2", "20260131", second=5), _listing("u", "2", "20260331"),
                _listing("u", None, "20260531"), _listing("u", None, "20260731"), _listing("u", "2", "20260831", "b"),
                _listing("u", "3", "20260831", "a"), _listing(None, "9", "20261031"), _listing("v", "1", "20261031"),
                _listing("v", "2", "20261031"), _listing("u", "2", "20261231")]
    rows = tagged(spark.createDataFrame(listings, RAW_SCHEMA), spark.createDataFrame([], RAW_SCHEMA))
    found = versions.apply_runs(rows, f"{database}.versions_small").orderBy("listing_url", "version").collect()
    assert [(r["listing_url"], r["version"], r["price"], str(r["valid_from"]), str(r["valid_to"])) for r in found] == [
        ("u", 1, "2", "2026-01-31", "2026-05-31"), ("u", 2, None, "2026-05-31", "2026-08-31"),
        ("u", 3, "2", "2026-08-31", "None"), ("v", 1, "2", "2026-10-31", "None")]


def _expected_archive(raw, feed, days=None):
    rows = tagged(raw, raw.limit(0)).filter("run_date is not null")
    if days is not None:
        rows = rows.filter(F.col("run_date").isin(days))
    return rows_of_spark(rows.select(F.lit(feed), "run_date", "source_file", *[
        F.nullif(F.col(c), F.lit("")) for c in SCRAPED_COLUMNS]))


def test_archive_replaces_only_the_runs_it_loads(spark, data_root, database):
    raws = {feed: read_raw(spark, f"{data_root}/odd", feed).filter(F.col("source_file").rlike("2026(0[5-8]|12)31"))
            for feed in ("rent", "sale")}
    folders = {feed: fresh_dir(spark, feed) for feed in raws}
    for feed, raw in raws.items():
        write_named_csv(raw, folders[feed], "source_file", SCRAPED_COLUMNS)
    everything = _expected_archive(raws["rent"], "rent") + _expected_archive(raws["sale"], "sale")
    table = f"{database}.archive"
    days = archive.landed_runs(spark, folders["rent"])
    assert [str(d) for d in days] == ["2026-05-31", "2026-07-31", "2026-08-31", "2026-12-31"]
    for day in (days[2], days[0]):
        archive.archive_runs(spark, folders, table, [day])
    some = _expected_archive(raws["rent"], "rent", [days[0], days[2]]) + \
        _expected_archive(raws["sale"], "sale", [days[0], days[2]])
    assert_same_bag(rows_of_spark(spark.table(table).select(*archive.ARCHIVE_SCHEMA.names)), some)
    assert_same_bag(rows_of_spark(archive.archive_runs(spark, folders, table)), everything)
    assert_same_bag(rows_of_spark(archive.archive_runs(spark, folders, table)), everything)
    # One run again, now from a single file.
    file = raws["rent"].filter(F.col("source_file").contains("20260531")).agg(F.min("source_file")).first()[0]
    fewer = {"rent": fresh_dir(spark, "fewer")}
    write_named_csv(raws["rent"].filter(F.col("source_file") == file), fewer["rent"], "source_file", SCRAPED_COLUMNS)
    found = archive.archive_runs(spark, fewer, table)
    assert {r[0] for r in found.filter("listing_type = 'rent' and run_date = '2026-05-31'").select(
        "source_file").distinct().collect()} == {file}
    assert found.filter("listing_type = 'sale'").count() == raws["sale"].count()


def test_archive_refuses_rows_with_other_fields(spark, scratch_dir, database):
    header = ",".join(SCRAPED_COLUMNS)
    good, bad = ",".join("abcdefghijklm"), ",".join("abcdefghijklmn")
    for name, lines in (("x_listings20260131_1_2.csv", [good]), ("x_listings20260331_1_2.csv", []), ("notes.csv", [bad])):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\r\n".join([header, *lines, ""]))
    table = f"{database}.archive_strict"
    assert archive.archive_runs(spark, {"rent": scratch_dir}, table).count() == 1
    with open(f"{scratch_dir}/x_listings20260331_1_2.csv", "a", encoding="utf-8", newline="") as file:
        file.write(bad + "\r\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        archive.archive_runs(spark, {"rent": scratch_dir}, table)
    assert spark.table(table).count() == 1
