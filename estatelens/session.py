"""Session settings and the shared work folder.

Jobs that write tables, files or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage; only a local session may fall back to a fresh folder
of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC wall-clock timestamps, adaptive execution with
# skew handling, Arrow batches small enough for long listing pages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "estatelens", shuffle_partitions: int = 8,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new private folder, which is then set
    as its checkpoint folder; a cluster session without one is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="estatelens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    root = work_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if ":/" not in path:  # a plain path; others name their file system, such as file:/tmp
        os.makedirs(path, exist_ok=False)
    return path


_SHIPPED: set[int] = set()
# Rows per Arrow batch in the library's Python functions. Rows may hold long texts, and a batch is held whole.
ROWS_PER_BATCH = 512
# Largest scan, in bytes as Spark estimates them, that is spread before a Python UDF.
SPREAD_BYTES = 1 << 30


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Arrow UDFs run the package's helpers inside executors. Where the package
    is not installed on the executors, a zip of it is added to the context,
    which Spark copies to every executor. The session's Arrow batches are
    also limited to ``ROWS_PER_BATCH`` rows, as Spark counts rows, not bytes.
    """
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(batch_rows)) <= ROWS_PER_BATCH:
        spark.conf.set(batch_rows, str(ROWS_PER_BATCH))
    context = spark.sparkContext
    if id(context) in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="estatelens-lib-"), "estatelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    context.addPyFile(archive)
    _SHIPPED.add(id(context))


def spread_for_python(df, basis=None):
    """Spread a DataFrame over all cores before a Python UDF when it has fewer partitions.

    Only a small table in few files is repartitioned, so that its pages are
    parsed in parallel rather than by one Python worker. Anything above
    ``SPREAD_BYTES`` is parsed where it is stored, however large the cluster.
    ``basis`` names the plain scan whose size and split count decide, so a
    join above it is not planned twice.
    """
    if df.isStreaming:
        return df
    scan = basis if basis is not None else df
    size = int(str(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size <= SPREAD_BYTES and scan.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
