"""Intermediate tables of multi-step operators, kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from estatelens.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder and read it back.

    Later steps start from the written rows, so a lost executor repeats only
    the current step. Unlike a checkpoint, the table has a known size, by
    which Spark chooses join strategies.
    """
    spark = df.sparkSession
    path = f"{fresh_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def condensed(df: DataFrame, label: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored result of ``step`` on the stored rows of ``df``; these rows, much larger, are then deleted."""
    spark = df.sparkSession
    path = f"{fresh_dir(spark, label)}/rows"
    df.write.parquet(path)
    result = stored(step(spark.read.schema(df.schema).parquet(path)), f"{label}-condensed")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result
