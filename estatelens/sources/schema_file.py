"""Table schemas kept as JSON files of ``{name, type, mode}`` entries.

The file is read as text by Spark (so it may live in any file system Spark
reads) and parsed into a ``StructType``. Type names map case-insensitively;
an unknown type name is an error.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema-file type names and the Spark types they map to.
TYPE_NAMES = {
    "STRING": T.StringType(),
    "INT64": T.LongType(),
    "INTEGER": T.LongType(),
    "FLOAT64": T.DoubleType(),
    "FLOAT": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def spark_type(type_name: str) -> T.DataType:
    try:
        return TYPE_NAMES[type_name.upper()]
    except KeyError:
        raise ValueError(f"unknown field type {type_name!r}") from None


def fields_to_schema(fields: list[dict]) -> T.StructType:
    """A ``StructType`` from ``{name, type, mode}`` entries in order; REQUIRED is not nullable."""
    return T.StructType([
        T.StructField(f["name"], spark_type(f["type"]), (f.get("mode") or "NULLABLE").upper() != "REQUIRED")
        for f in fields])


def read_schema_file(spark: SparkSession, path: str) -> T.StructType:
    """Read one JSON schema file (a list of field entries) into a ``StructType``."""
    text = spark.read.option("wholetext", "true").text(path).first()
    if text is None:
        raise ValueError(f"schema file {path!r} is empty")
    return fields_to_schema(json.loads(text[0]))


def schema_documents(schema_fields: DataFrame) -> DataFrame:
    """One JSON document per schema name from a field table, fields in position order.

    Repeated rows of a (schema, position) are copies and count once.
    """
    entries = schema_fields.dropDuplicates(["schema_name", "position"]).select(
        "schema_name", "position",
        F.struct(F.col("field_name").alias("name"), F.col("field_type").alias("type"),
                 F.col("field_mode").alias("mode")).alias("entry"))
    grouped = entries.groupBy("schema_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "entry"))).alias("items"))
    return grouped.select("schema_name", F.to_json(F.transform("items", lambda x: x["entry"])).alias("document"))


# A value of each type, which tells Spark that a checked column has no NULL.
_FILLERS = {
    T.StringType(): "",
    T.LongType(): 0,
    T.DoubleType(): 0.0,
    T.DateType(): datetime.date(1970, 1, 1),
    T.TimestampType(): datetime.datetime(1970, 1, 1),
}


def require_values(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema``; those it declares not nullable are so, and a NULL there is an error."""
    required = [f for f in schema.fields if not f.nullable]
    for f in required:
        df = df.filter(F.col(f.name).isNotNull() | F.raise_error(F.lit(f"required field {f.name} is NULL")).cast(
            "boolean"))
    return df.select(*[F.col(f.name) if f.nullable else F.coalesce(
        F.col(f.name), F.lit(_FILLERS[f.dataType]).cast(f.dataType)).alias(f.name) for f in schema.fields])


def load_with_schema_file(spark: SparkSession, paths, schema_path: str, fmt: str = "parquet") -> DataFrame:
    """Load files typed by a JSON schema file; columns come in file order, and REQUIRED ones hold no NULL."""
    from estatelens.sources.loaders import load_format

    schema = read_schema_file(spark, schema_path)
    return require_values(load_format(spark, fmt, paths, schema), schema)
