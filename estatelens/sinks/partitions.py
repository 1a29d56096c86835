"""Tables whose partitions are replaced one by one, each all or nothing.

New rows are first written to a folder of their own. A partition then changes
by pointing its catalog entry to its new folder, which takes one step, so
readers see its old rows or its new ones. Other partitions are not touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estatelens.functions.rules import sql_literal
from estatelens.session import fresh_dir
from estatelens.sinks.files import _fs
from estatelens.sinks.tables import _quote


def create_partitioned_table(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """An empty Parquet table partitioned by ``keys``, unless the table exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({columns}) USING parquet "
              f"PARTITIONED BY ({', '.join(keys)}) LOCATION '{fresh_dir(spark, table)}'")


def _literal(value: str | dt.date) -> str:
    return f"DATE'{value.isoformat()}'" if isinstance(value, dt.date) else sql_literal(value)


def replace_partitions(df: DataFrame, table: str, keys: Sequence[str],
                       partitions: Sequence[tuple[str | dt.date, ...]], gathered: bool = False) -> None:
    """Give each of the named partitions, in order, the rows that ``df`` holds for it, or none if it holds none.

    ``partitions`` lists values of ``keys`` (plain names and dates). ``df`` may
    hold no rows of other partitions. All rows are written by one job; if it
    fails, no partition has changed. With ``gathered``, each task of ``df``
    already has rows of few partitions, and they are written without a shuffle.
    """
    spark = df.sparkSession
    folder = f"{fresh_dir(spark, table)}/rows"
    # Gathers the rows of a partition into few files, several tasks sharing a large one.
    rows = df if gathered else df.hint("rebalance", *keys)
    rows.write.partitionBy(*keys).parquet(folder)
    known = set(partition_values(spark, table))
    for values in partitions:
        place = f"{folder}/" + "/".join(f"{key}={value}" for key, value in zip(keys, values))
        fs, path = _fs(spark, place)
        fs.mkdirs(path)
        named = ", ".join(f"`{key}` = {_literal(value)}" for key, value in zip(keys, values))
        change = "PARTITION ({}) SET LOCATION" if tuple(map(str, values)) in known else "ADD PARTITION ({}) LOCATION"
        spark.sql(f"ALTER TABLE {_quote(table)} {change.format(named)} '{place}'")
    spark.sql(f"REFRESH TABLE {_quote(table)}")


def partition_values(spark: SparkSession, table: str) -> list[tuple[str, ...]]:
    """The key values of every partition, as text."""
    rows = spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()
    return [tuple(part.split("=", 1)[1] for part in row[0].split("/")) for row in rows]
