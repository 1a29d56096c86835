"""Load and publish jobs over a data folder: CSV export, raw table replace and
append, and typed table creation from schema files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.runs import run_date
from estatelens.schemas import RAW_SCHEMA, SCRAPED_COLUMNS
from estatelens.session import fresh_dir, work_root
from estatelens.sinks.files import write_named_csv
from estatelens.sinks.tables import (append_table, create_table_if_absent, ensure_database, load_into_table,
                                     replace_table)
from estatelens.sources.loaders import (QUOTED_CSV_OPTIONS, check_format, delimited_load, detected_delimited_load,
                                        load_format, parquet_load)
from estatelens.sources.schema_file import fields_to_schema
from estatelens.tables import read_table, table_path


def _fresh_database(spark: SparkSession, label: str) -> str:
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    ensure_database(spark, name)
    return name


def export_chunk_files(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the 13 scraped columns as one CSV file per chunk file name, then count each file's data rows.

    The counts are read back from the written files, so they also check the
    round trip.
    """
    spark = raw.sparkSession
    write_named_csv(raw, out_dir, "source_file", SCRAPED_COLUMNS)
    back = (spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in SCRAPED_COLUMNS]))
            .options(**QUOTED_CSV_OPTIONS).csv(f"{out_dir.rstrip('/')}/*")
            .withColumn("file_name", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)))
    return back.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))


def chunked_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rent rows written as one CSV file per chunk file name, with each file's row count."""
    raw = read_table(spark, folder, "rent_listings_raw")
    return export_chunk_files(raw, fresh_dir(spark, "chunk-csv"))


def parquet_listing_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sale listings read with the declared 16-column schema."""
    return parquet_load(spark, table_path(folder, "sale_listings_raw"), RAW_SCHEMA)


def _latest_stamps(raw: DataFrame, n: int) -> list:
    dates = raw.select(run_date(F.col("source_file")).alias("d")).distinct().orderBy(F.col("d").desc()).limit(n)
    return [r["d"] for r in dates.collect()][::-1]


def rows_of_run(raw: DataFrame, day) -> DataFrame:
    """The raw rows whose chunk file names the given run date."""
    return raw.filter(run_date(F.col("source_file")) == F.lit(day))


def raw_table_overwrite(spark: SparkSession, folder: str, run_day=None) -> DataFrame:
    """Replace a raw sale table with the rows of one run (default the latest), all or nothing."""
    raw = read_table(spark, folder, "sale_listings_raw")
    day = run_day or _latest_stamps(raw, 1)[0]
    table = f"{_fresh_database(spark, 'listings_raw')}.sale_listings_raw"
    replace_table(rows_of_run(raw, day), table)
    return spark.table(table)


def raw_table_append(spark: SparkSession, folder: str, run_days: Sequence | None = None) -> DataFrame:
    """Append the rows of two runs (default the two latest) to an empty raw rent table, keeping duplicates."""
    raw = read_table(spark, folder, "rent_listings_raw")
    days = list(run_days) if run_days else _latest_stamps(raw, 2)
    table = f"{_fresh_database(spark, 'listings_raw')}.rent_listings_raw"
    create_table_if_absent(spark, table, RAW_SCHEMA)
    for day in days:
        append_table(rows_of_run(raw, day), table)
    return spark.table(table)


def schema_of(schema_fields: DataFrame, schema_name: str) -> T.StructType:
    """The typed schema of one schema name of a field table (a few dozen rows at most)."""
    rows = (schema_fields.filter(F.col("schema_name") == schema_name)
            .dropDuplicates(["schema_name", "position"]).orderBy("position").collect())
    return fields_to_schema([{"name": r["field_name"], "type": r["field_type"], "mode": r["field_mode"]}
                             for r in rows])


def create_tables_from_schemas(spark: SparkSession, schema_fields: DataFrame, database: str) -> DataFrame:
    """Create the database and one empty typed table per schema name, leaving existing tables alone.

    Returns the columns of the tables created by this call, in position order.
    """
    ensure_database(spark, database)
    names = [r["schema_name"] for r in schema_fields.select("schema_name").distinct().collect()]
    described = []
    for name in sorted(names):
        schema = schema_of(schema_fields, name)
        if create_table_if_absent(spark, f"{database}.{name}", schema):
            for i, f in enumerate(schema.fields, start=1):
                described.append((name, i, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(described, "table_name string, position int, column_name string, "
                                            "data_type string, nullable boolean")


def create_table_if_absent_job(spark: SparkSession, folder: str) -> DataFrame:
    """A new database with one empty typed table per schema of the field table, and their columns."""
    database = f"listings_{uuid.uuid4().hex[:10]}"
    work_root(spark)
    return create_tables_from_schemas(spark, read_table(spark, folder, "schema_fields"), database)


def multi_format_load(spark: SparkSession, fmt: str, batches: Sequence[Sequence[str]], schema: T.StructType,
                      table: str, write_disposition: str = "WRITE_APPEND",
                      create_disposition: str = "CREATE_IF_NEEDED") -> DataFrame:
    """Load each list of files of a named format into one table in turn; append is the default.

    The format name is checked before anything is written; the target is
    created when absent unless the create disposition forbids it.
    """
    check_format(fmt)
    for paths in batches:
        df = load_format(spark, fmt, paths, schema).select(*[F.col(f.name) for f in schema.fields])
        load_into_table(df, table, create_disposition, write_disposition)
    if not spark.catalog.tableExists(table):
        create_table_if_absent(spark, table, schema)
    return spark.table(table)


def load_delimited_files(spark: SparkSession, paths: Sequence[str], table: str, delimiter: str = ",",
                         schema: T.StructType | None = None, create_disposition: str = "CREATE_IF_NEEDED",
                         write_disposition: str = "WRITE_APPEND") -> DataFrame:
    """Load delimited text files, each with a header line, into a named table; returns the table.

    Without a schema, column types are detected over all files together, so
    the order of ``paths`` does not matter. Rows are appended unless told
    otherwise, and an absent table is created unless that is forbidden. When
    detected types are appended to a table, its own types decide: values that
    do not fit them fail the load.
    """
    rows = detected_delimited_load(spark, paths, delimiter) if schema is None else \
        delimited_load(spark, paths, schema, delimiter)
    load_into_table(rows, table, create_disposition, write_disposition)
    return spark.table(table)
