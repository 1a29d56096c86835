"""Loaders and sinks: round trips, strictness and all-or-nothing table replacement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.plans import io
from estatelens.schemas import CRAWL_REQUEST_SCHEMA, RAW_SCHEMA, SCRAPED_SCHEMA
from estatelens.sinks import tables
from estatelens.sinks.tables import append_table, create_table_if_absent, ensure_database, replace_table
from estatelens.sources import schema_file
from frames import assert_same_bag, rows_of_spark

# Made-up listing rows with awkward text: commas, quotes, line breaks, spaces, NULLs, non-ASCII.
AWKWARD = [
    ("12, Main Road, Yaba, Lagos", "Available", "2", None, "3", 'The "Best" Flat', None, "yes", None,
     "1,200 sqm", None, "2500000", "NGN", "a.csv"),
    ("  Ikọyi,\nLagos  ", None, None, None, None, None, None, None, None, None, None, "N/A", "N/A", "a.csv"),
    ("Lekki, Lagos", "Sold", "1", "1", "1", "House", "yes", None, "yes", None, "40 sqm", "1,000", "USD", "b.csv"),
    ("Lekki, Lagos", "Sold", "1", "1", "1", "House", "yes", None, "yes", None, "40 sqm", "1,000", "USD", "b.csv"),
]


WITH_FILE = T.StructType(SCRAPED_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


def _awkward(spark):
    return spark.createDataFrame(AWKWARD, WITH_FILE)


def test_export_counts_rows_per_file(spark, scratch_dir):
    counts = {r.file_name: r.data_rows for r in io.export_chunk_files(_awkward(spark), scratch_dir).collect()}
    assert counts == {"a.csv": 2, "b.csv": 2}


def test_required_fields_stay_required(spark):
    schema = schema_file.fields_to_schema([
        {"name": name, "type": kind, "mode": "REQUIRED"} for name, kind in
        (("a", "INT64"), ("b", "STRING"), ("c", "FLOAT64"), ("d", "DATE"), ("e", "TIMESTAMP"))
    ] + [{"name": "f", "type": "STRING", "mode": "NULLABLE"}])
    rows = spark.sql("SELECT x AS a, 'b' AS b, 1.5D AS c, DATE'2024-01-02' AS d, TIMESTAMP'2024-01-02 03:04:05' AS e, "
                     "CAST(NULL AS STRING) AS f FROM VALUES (1L), (CAST(NULL AS BIGINT)) AS t(x)")
    good = schema_file.require_values(rows.filter("a = 1"), schema)
    assert good.schema == schema
    assert rows_of_spark(good) == rows_of_spark(rows.filter("a = 1"))
    with pytest.raises(Exception, match="required field a is NULL"):
        schema_file.require_values(rows, schema).collect()


def test_schema_documents_round_trip(spark, data_root, scratch_dir):
    fields = spark.read.parquet(f"{data_root}/odd/schema_fields.parquet")
    docs = {r.schema_name: r.document for r in schema_file.schema_documents(fields).collect()}
    path = os.path.join(scratch_dir, "rent.json")
    with open(path, "w") as fh:
        fh.write(docs["rent_listings_raw"])
    schema = schema_file.read_schema_file(spark, path)
    assert [f.name for f in schema.fields] == [f.name for f in RAW_SCHEMA.fields]
    loaded = schema_file.load_with_schema_file(spark, f"{data_root}/odd/rent_listings_raw.parquet", path)
    raw = spark.read.parquet(f"{data_root}/odd/rent_listings_raw.parquet")
    assert_same_bag(rows_of_spark(loaded), rows_of_spark(raw))


def test_create_table_if_absent_is_idempotent(spark, data_root):
    fields = spark.read.parquet(f"{data_root}/odd/schema_fields.parquet")
    first = io.create_tables_from_schemas(spark, fields, "created_once").collect()
    assert {r.table_name for r in first} == {"rent_listings_raw", "sale_listings_raw", "staged_listings",
                                            "crawl_requests"}
    assert spark.table("created_once.staged_listings").count() == 0
    by_table = {(r.table_name, r.position): r for r in first}
    assert by_table[("crawl_requests", 1)].nullable is False
    assert by_table[("staged_listings", 5)].data_type == "bigint"
    assert io.create_tables_from_schemas(spark, fields, "created_once").count() == 0


def test_replace_is_all_or_nothing(spark):
    ensure_database(spark, "replace_case")
    table = "replace_case.t"
    replace_table(spark.range(3).withColumnRenamed("id", "x"), table)
    replace_table(spark.range(5).withColumnRenamed("id", "x"), table)
    assert spark.table(table).count() == 5
    failing = spark.range(4).withColumnRenamed("id", "x").withColumn(
        "x", F.when(F.col("x") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("x")).cast("bigint"))
    with pytest.raises(Exception):
        replace_table(failing, table)
    assert sorted(r.x for r in spark.table(table).collect()) == [0, 1, 2, 3, 4]


def test_append_keeps_duplicates(spark):
    ensure_database(spark, "append_case")
    table = "append_case.t"
    create_table_if_absent(spark, table, spark.range(1).schema)
    append_table(spark.range(2), table)
    append_table(spark.range(2), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 0, 1, 1]


def test_overwrite_and_append_jobs(spark, data_root):
    folder = f"{data_root}/odd"
    over = io.raw_table_overwrite(spark, folder)
    raw = spark.read.parquet(f"{folder}/sale_listings_raw.parquet")
    assert over.count() == raw.filter(F.col("source_file").contains("_listings20261231")).count()
    appended = io.raw_table_append(spark, folder)
    rent = spark.read.parquet(f"{folder}/rent_listings_raw.parquet")
    want = rent.filter(F.col("source_file").contains("_listings20261231")
                       | F.col("source_file").contains("_listings20261031"))
    assert_same_bag(rows_of_spark(appended), rows_of_spark(want))


def test_multi_format_load_appends(spark, data_root, scratch_dir):
    requests = spark.read.parquet(f"{data_root}/sf0.01/crawl_requests.parquet")
    batches = []
    for category in ("for_rent", "for_sale"):
        path = os.path.join(scratch_dir, category)
        requests.filter(F.col("category") == category).write.option("dateFormat", "yyyy-MM-dd").json(path)
        batches.append([path])
    ensure_database(spark, "multi_case")
    with pytest.raises(ValueError):
        io.multi_format_load(spark, "xml", batches, CRAWL_REQUEST_SCHEMA, "multi_case.never")
    assert not spark.catalog.tableExists("multi_case.never")
    got = io.multi_format_load(spark, "JSON", batches, CRAWL_REQUEST_SCHEMA, "multi_case.requests")
    assert_same_bag(rows_of_spark(got), rows_of_spark(requests))
    again = io.multi_format_load(spark, "json", batches, CRAWL_REQUEST_SCHEMA, "multi_case.requests")
    assert again.count() == 2 * requests.count()


def test_parquet_load_reads_everything(spark, data_root):
    got = io.parquet_listing_load(spark, f"{data_root}/odd")
    raw = spark.read.parquet(f"{data_root}/odd/sale_listings_raw.parquet")
    assert got.columns == [f.name for f in RAW_SCHEMA.fields]
    assert_same_bag(rows_of_spark(got), rows_of_spark(raw))


def test_dispositions(spark):
    from estatelens.sinks.tables import load_into_table

    ensure_database(spark, "disposition_case")
    table = "disposition_case.t"
    with pytest.raises(ValueError):
        load_into_table(spark.range(2), table, create_disposition="CREATE_NEVER")
    load_into_table(spark.range(2), table, write_disposition="WRITE_EMPTY")
    with pytest.raises(ValueError):
        load_into_table(spark.range(2), table, write_disposition="WRITE_EMPTY")
    load_into_table(spark.range(2), table)
    assert spark.table(table).count() == 4
    load_into_table(spark.range(3), table, write_disposition="write_truncate")
    assert spark.table(table).count() == 3
    with pytest.raises(ValueError):
        load_into_table(spark.range(1), table, write_disposition="WRITE_SOMETIMES")


def test_replacing_keeps_new_columns_and_appending_matches_names(spark):
    from estatelens.sinks.tables import append_table, ensure_database, replace_table

    ensure_database(spark, "column_case")
    replace_table(spark.createDataFrame([("x", "y")], "a string, b string"), "column_case.t")
    append_table(spark.createDataFrame([("q", "p")], "b string, a string"), "column_case.t")
    assert sorted(map(tuple, spark.table("column_case.t").collect())) == [("p", "q"), ("x", "y")]
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([("p",)], "a string"), "column_case.t")
    replace_table(spark.createDataFrame([("x", "y", 1)], "a string, b string, c int"), "column_case.t")
    assert [tuple(r) for r in spark.table("column_case.t").collect()] == [("x", "y", 1)]


def test_a_failed_change_of_columns_keeps_the_old_table(spark, monkeypatch):
    ensure_database(spark, "swap_case")
    table, old, new = "swap_case.prices", spark.range(3), spark.range(2).selectExpr("id AS a", "'x' AS b")
    tables.replace_table(old, table)
    rename = tables._rename

    def killed(*_):
        raise KeyboardInterrupt

    def refused(session, name, to):
        if name.endswith("__entering"):
            raise RuntimeError("refused")
        rename(session, name, to)

    with monkeypatch.context() as patch:
        for step, error in (("_create", KeyboardInterrupt), ("_rename", KeyboardInterrupt)):
            patch.setattr(tables, step, killed)
            with pytest.raises(error):
                tables.replace_table(new, table)
            patch.undo()
            assert spark.table(table).count() == 3
        patch.setattr(tables, "_rename", refused)
        with pytest.raises(RuntimeError):
            tables.replace_table(new, table)
        assert spark.table(table).columns == ["id"]
    rename(spark, table, f"{table}__leaving")  # as after a job killed between two steps
    tables.replace_table(new, table)
    assert spark.table(table).columns == ["a", "b"]
    assert [t.name for t in spark.catalog.listTables("swap_case")] == ["prices"]
