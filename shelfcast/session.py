"""Session helpers: where jobs write their tables, and size-checked broadcasts.

Jobs never pick a machine-local folder.  Tables a job must persist go under the
shared folder the cluster names in ``spark.checkpoint.dir``; when a session has
none (a laptop, a test), the warehouse folder of the session is used instead and
registered as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast to every task.
# 2 million short rows stay well under 200 MB on the executors.
BROADCAST_MAX_ROWS = 2_000_000
# Rows that one task of a shuffle over a whole table gets; at some 300 bytes a row
# they sort and aggregate in a few hundred MB.
ROWS_PER_TASK = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, setting it up if the session has none."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_shelfcast"
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of table ``name``; nothing is overwritten."""
    return f"{checkpoint_root(spark)}/tables/{name}/run-{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, path: str | None = None,
                partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written copy.

    Reading the copy back cuts the lineage: later steps and retries start from
    the files, not from a recomputation of the whole plan.
    """
    spark = df.sparkSession
    target = path or new_output_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def cpu_partitions(spark: SparkSession, per_core: int = 3) -> int:
    """Partition count for CPU-heavy grouped pandas work: a few tasks per core of the cluster.

    Inputs of such stages are small in bytes but expensive per row, so they are
    repartitioned to an explicit count, which adaptive execution does not
    coalesce into a handful of tasks.
    """
    return max(1, spark.sparkContext.defaultParallelism * per_core)


def rows_partitions(spark: SparkSession, rows: int) -> int | None:
    """How many partitions a shuffle of ``rows`` rows needs; None if Spark may choose (see ``partition_by_rows``)."""
    if rows <= ROWS_PER_TASK:
        return None
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def partition_by_rows(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Hash-partition a table by ``keys`` so that a task's memory does not grow with the table.

    Adaptive execution merges partitions by their compressed bytes, and sales rows
    compress so well that one task could get many million.  A table of more than
    ``ROWS_PER_TASK`` rows therefore gets an explicit number of partitions, which
    stays as it is.  Counting a Parquet table reads only its file footers; give
    ``rows``, the most there can be, where ``df`` is costly to count.
    """
    partitions = rows_partitions(df.sparkSession, df.count() if rows is None else rows)
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a DataFrame over the files.

    Used before iterative work (model fits, repeated searches): the plan runs
    once, later passes read compact Parquet, and a lost executor re-reads files
    instead of recomputing the lineage.
    """
    return write_table(df, name)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; larger sides join by shuffle.

    The count is a small job on a dimension table.  Beyond ``max_rows`` the
    DataFrame is returned unhinted, so Spark (and adaptive execution, which
    measures the real shuffle size) chooses the join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Grouped pandas functions are pickled by reference to their module, so
    workers must be able to import ``shelfcast``.  The package is zipped once
    per application on the driver and added with ``addPyFile``, which serves
    it to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="shelfcast-pkg-"), "shelfcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
