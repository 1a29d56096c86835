"""Writing one named CSV file per value of a column, such as one file per chunk.

Spark writes the rows partitioned by the name column into a staging folder,
one task per name so each name gets exactly one part file; each part file is
then renamed to its final name with the Hadoop file system API, a metadata
operation that works the same on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# CSV as the listing files are written: header, doubled quotes, CR LF lines,
# NULL as an empty field, spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Files renamed at the same time; on object stores each rename waits for a copy.
MOVES_AT_ONCE = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def write_named_csv(df: DataFrame, out_dir: str, name_col: str, columns: Sequence[str]) -> list[str]:
    """Write ``columns`` of ``df`` as one CSV file per distinct ``name_col`` value, named by it.

    Returns the written file names. A name that already exists in
    ``out_dir`` is an error: write each run into a folder of its own.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (df.select(name_col, *columns).repartition(name_col).write.partitionBy(name_col)
     .options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(staging))
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, staging)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    _, out_path = _fs(spark, out_dir)
    taken = {status.getPath().getName() for status in fs.listStatus(out_path)}
    parts: dict[str, object] = {}
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/{name_col}=*/part-*")) or []:
        part = status.getPath()
        name = unescape(part.getParent().getName()[len(name_col) + 1:])
        if name in parts:
            raise RuntimeError(f"expected one part file for {name!r}, found more")
        if name in taken:
            raise FileExistsError(f"{out_dir}/{name} already exists")
        parts[name] = part

    def move(name: str) -> None:
        if not fs.rename(parts[name], jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{name}")):
            raise RuntimeError(f"could not move the file for {name!r} into place")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(move, parts))
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return sorted(parts)
