"""Publishing tables and views in the session catalog.

``replace_table`` is all or nothing: rows are written to a new folder of
their own and the catalog entry is repointed only after the write has
succeeded, so readers see either the old rows or the new ones. Earlier
folders are kept; a retention job may remove them once no reader needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estatelens.session import work_root


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when absent, under the shared work folder unless told otherwise."""
    where = location or f"{work_root(spark)}/databases/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _version_dir(spark: SparkSession, table: str) -> str:
    return f"{work_root(spark)}/tables/{table}/v-{uuid.uuid4().hex}"


def _create(spark: SparkSession, table: str, schema: T.StructType, fmt: str, folder: str) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {_quote(table)} ({columns}) USING {fmt} LOCATION '{folder}'")


def _rename(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(table)} RENAME TO {_quote(name)}")


def _swap_in(spark: SparkSession, table: str, schema: T.StructType, fmt: str, folder: str) -> None:
    """Put a table with other columns in the place of ``table``, which stays readable if that fails."""
    entering, leaving = f"{table}__entering", f"{table}__leaving"
    if table_exists(spark, leaving) and not table_exists(spark, table):
        _rename(spark, leaving, table)  # an earlier job was killed between the two steps below
    for left_over in (entering, leaving):
        spark.sql(f"DROP TABLE IF EXISTS {_quote(left_over)}")
    _create(spark, entering, schema, fmt, folder)
    _rename(spark, table, leaving)
    try:
        _rename(spark, entering, table)
    except Exception:
        _rename(spark, leaving, table)
        raise
    spark.sql(f"DROP TABLE {_quote(leaving)}")


def replace_table(df: DataFrame, table: str, fmt: str = "parquet") -> str:
    """Replace a table's rows and columns with those of ``df``. Returns the new data folder.

    With unchanged columns, the catalog entry moves to the new rows in one
    step. With other columns, a new entry is prepared and takes the old one's
    name; a failure before that is done leaves the old table in place.
    """
    spark = df.sparkSession
    folder = _version_dir(spark, table)
    df.write.format(fmt).mode("errorifexists").save(folder)
    columns = [(f.name, f.dataType) for f in df.schema.fields]
    if not table_exists(spark, table) and not table_exists(spark, f"{table}__leaving"):
        _create(spark, table, df.schema, fmt, folder)
    elif table_exists(spark, table) and columns == [(f.name, f.dataType) for f in spark.table(table).schema.fields]:
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {_quote(table)}")
    else:
        _swap_in(spark, table, df.schema, fmt, folder)
    return folder


def append_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Append rows, duplicates kept; the table is created if absent.

    Columns are matched by name. A column that only one side has is an error.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        create_table_if_absent(spark, table, df.schema, fmt)
    columns = spark.table(table).columns
    if sorted(columns) != sorted(df.columns):
        raise ValueError(f"columns of {table} are {columns}, those of the new rows {df.columns}")
    df.select(*columns).write.format(fmt).mode("append").insertInto(table)


def create_table_if_absent(spark: SparkSession, table: str, schema: T.StructType, fmt: str = "parquet") -> bool:
    """Create an empty typed table unless one exists; returns whether it was created."""
    if table_exists(spark, table):
        return False
    cols = []
    for f in schema.fields:
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}")
    folder = _version_dir(spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({', '.join(cols)}) USING {fmt} LOCATION '{folder}'")
    return True


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a model as a view without storing rows (a temporary view of the session)."""
    df.createOrReplaceTempView(name)


def publish_stored_view(spark: SparkSession, name: str, statement: str) -> None:
    """Publish a model as a view of the catalog, which other and later sessions can read.

    ``statement`` may only read tables and views of the catalog.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {statement}")


def describe_columns(spark: SparkSession, table: str) -> list[tuple[int, str, str, bool]]:
    """(position, column name, type, nullable) of a table's columns."""
    schema = spark.table(table).schema
    return [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields, start=1)]


# Create and write dispositions accepted by :func:`load_into_table`.
CREATE_DISPOSITIONS = ("CREATE_IF_NEEDED", "CREATE_NEVER")
WRITE_DISPOSITIONS = ("WRITE_APPEND", "WRITE_TRUNCATE", "WRITE_EMPTY")


def load_into_table(df: DataFrame, table: str, create_disposition: str = "CREATE_IF_NEEDED",
                    write_disposition: str = "WRITE_APPEND", fmt: str = "parquet") -> None:
    """Write rows into a table under a create and a write disposition.

    CREATE_NEVER requires the table to exist. WRITE_APPEND keeps duplicates,
    WRITE_TRUNCATE replaces all rows (all or nothing) and WRITE_EMPTY appends
    only to an empty table.
    """
    create = create_disposition.upper()
    write = write_disposition.upper()
    if create not in CREATE_DISPOSITIONS:
        raise ValueError(f"unknown create disposition {create_disposition!r}")
    if write not in WRITE_DISPOSITIONS:
        raise ValueError(f"unknown write disposition {write_disposition!r}")
    spark = df.sparkSession
    exists = table_exists(spark, table)
    if not exists and create == "CREATE_NEVER":
        raise ValueError(f"table {table} does not exist and may not be created")
    if write == "WRITE_TRUNCATE":
        replace_table(df, table, fmt)
        return
    if exists and write == "WRITE_EMPTY" and not spark.table(table).isEmpty():
        raise ValueError(f"table {table} is not empty")
    append_table(df, table, fmt)
