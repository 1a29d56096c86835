"""Loading delimited text files into a named table."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from estatelens.plans.io import load_delimited_files
from estatelens.sinks.tables import ensure_database
from frames import assert_same_bag, rows_of_spark

HEADER = "id;name;size;seen;code;open;note"
FIRST = ['1;"a" b;10;2026-01-31;007;true;', "2; outer ;;2026-02-28;12;false;x"]
SECOND = ["-3;c,d\\n;2.5;;13;;", "4;é'|;7;2026-03-31;14;true; "]
EXPECTED = [(1, '"a" b', 10.0, dt.date(2026, 1, 31), "007", True, None),
            (2, " outer ", None, dt.date(2026, 2, 28), "12", False, "x"),
            (-3, "c,d\\n", 2.5, None, "13", None, None), (4, "é'|", 7.0, dt.date(2026, 3, 31), "14", True, " ")]


@pytest.fixture()
def files(scratch_dir) -> list[str]:
    for name, lines in (("one.txt", FIRST), ("two.txt", SECOND)):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join([HEADER, *lines, ""]))
    return [f"{scratch_dir}/one.txt", f"{scratch_dir}/two.txt"]


@pytest.fixture()
def table(spark) -> str:
    database = f"delimited_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database)
    return f"{database}.loaded"


def test_types_hold_for_all_files_in_any_order(spark, files, table):
    loaded = load_delimited_files(spark, files, table, ";")
    assert [kind for _, kind in loaded.dtypes] == ["bigint", "string", "double", "date", "string", "boolean", "string"]
    assert_same_bag(rows_of_spark(loaded), EXPECTED)
    turned = load_delimited_files(spark, files[::-1], f"{table}_turned", ";")
    assert turned.schema == loaded.schema
    assert_same_bag(rows_of_spark(turned), EXPECTED)


def test_loading_again_appends_or_replaces(spark, files, table):
    for _ in range(2):
        loaded = load_delimited_files(spark, files, table, ";")
    assert_same_bag(rows_of_spark(loaded), EXPECTED * 2)
    for _ in range(2):
        loaded = load_delimited_files(spark, files, table, ";", write_disposition="WRITE_TRUNCATE")
        assert_same_bag(rows_of_spark(loaded), EXPECTED)


def test_a_schema_overrides_detection_and_tables_may_be_required(spark, files, table):
    from pyspark.sql import types as T

    texts = T.StructType([T.StructField(name, T.StringType()) for name in HEADER.split(";")])
    with pytest.raises(ValueError, match="does not exist"):
        load_delimited_files(spark, files, table, ";", texts, create_disposition="CREATE_NEVER")
    loaded = load_delimited_files(spark, files, table, ";", texts)
    assert {kind for _, kind in loaded.dtypes} == {"string"} and loaded.filter("size = '2.5'").count() == 1


def test_files_with_different_headers_are_refused(spark, files, table, scratch_dir):
    with open(f"{scratch_dir}/three.txt", "w", encoding="utf-8") as file:
        file.write(HEADER.replace("id;name", "name;id") + "\n" + FIRST[0] + "\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        load_delimited_files(spark, [*files, f"{scratch_dir}/three.txt"], table, ";")
