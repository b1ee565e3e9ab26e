"""Keep the latest delivered row per id, and store-day totals, up to date from arriving feed files.

Delivered files land as Parquet files of raw lines (the ``sales_feed``
schema) in a landing folder.  ``start_feed_stream`` reads them with the file
stream source, which records in its checkpoint which files it has taken, so a
restart resumes after the last applied file and never applies a file twice.

* Rejected lines are appended to a quarantine table by an exactly-once file sink.
* Of the parsed rows of an id, the one delivered last counts (latest arrival, then
  larger file name, then larger line number).  A batch compares its rows with those
  that earlier batches kept for the same ids, in one join; a row arriving late with
  an older arrival time changes nothing.
* Where an id's latest row changes, the batch takes the old values off their
  store-days and adds the new ones, so a re-sent file adds nothing.

Each batch writes its changes to new folders and then names them in a commit, one
small file.  Readers follow the commits; what a stopped attempt left does not
count.  Every ``compact_every`` batches the changes so far are summed up in one
table each, so readers never open more batches than that.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import broadcast_if_small, write_table
from shelfcast.sources.feed import FEED_FIELDS, classify_feed_lines, latest_per_id
from shelfcast.sources.schemas import SALES_FEED

ORDER_FIELDS = ("received_at", "file_name", "line_no")
LATEST_COLUMNS = ("id", "date", "store_nbr", "family", "sales", "onpromotion", "received_at", "file_name")
LATEST_SCHEMA = ("id long, date date, store_nbr long, family string, sales double, onpromotion int, "
                 "received_at timestamp_ntz, file_name string, line_no int")
TOTALS_SCHEMA = "date date, store_nbr long, n_rows long, sales double, onpromotion long"
COMMIT_SCHEMA = "batch_id long, whole boolean, latest string, totals string"
COMPACT_EVERY = 50
BATCH_BYTES = 16 * 1024 * 1024


@dataclass
class FeedStreamPaths:
    """Folders of one feed stream: its checkpoints and output tables, all under ``root``."""

    root: str

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def latest_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/latest"

    @property
    def rejects_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/rejects"

    def new_folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch-{batch_id}-{uuid.uuid4().hex}"


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed lines, oldest files first.

    A batch takes files up to ``BATCH_BYTES``, however many these are, unless their
    number is given: a batch has a fixed cost, and delivered files can be tiny.
    """
    reader = spark.readStream.schema(SALES_FEED).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(landing_dir).select(*SALES_FEED.fieldNames())


def latest_changes(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """Per id whose latest row changes: that row, and as ``replaced`` the row it had before (NULL if new).

    ``arrived`` holds the latest arriving row of each id, ``known`` earlier rows.
    """
    ids = broadcast_if_small(arrived.select("id"))
    before = latest_per_id(known.join(ids, "id", "left_semi"))
    before = before.select("id", F.struct(*[F.col(c).alias(c) for c in before.columns if c != "id"]).alias("replaced"))
    newer = F.struct(*ORDER_FIELDS) > F.struct(*[F.col(f"replaced.{c}").alias(c) for c in ORDER_FIELDS])
    return arrived.join(before, "id", "left").where(F.col("replaced").isNull() | newer)


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "store_nbr").agg(*[F.sum(c).alias(c) for c in ("n_rows", "sales", "onpromotion")])


def _day_rows(values: DataFrame, sign: int) -> DataFrame:
    return values.select("date", "store_nbr", F.lit(sign).cast("long").alias("n_rows"),
                         (sign * F.coalesce("sales", F.lit(0.0))).alias("sales"),
                         (sign * F.coalesce(F.col("onpromotion").cast("long"), F.lit(0))).alias("onpromotion"))


def totals_of(latest: DataFrame) -> DataFrame:
    """Store-day totals over latest rows: ids, summed sales and promotions (NULLs ignored, 0 when all NULL)."""
    return _sum_totals(_day_rows(latest, 1))


def total_changes(changes: DataFrame) -> DataFrame:
    """What ``latest_changes`` add to the totals of every store-day: new values less those they replace."""
    replaced = changes.where("replaced IS NOT NULL").select("replaced.*")
    return _sum_totals(_day_rows(changes, 1).unionByName(_day_rows(replaced, -1))).where(
        "n_rows != 0 OR sales != 0 OR onpromotion != 0")


def _folders(spark: SparkSession, paths: FeedStreamPaths, before: int | None = None) -> list:
    """The commits that make up the tables (``before`` a batch): the last summed-up one and the batches after it."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(paths.commits)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    # A batch applied again after a stop has two equal commits; one of them counts.
    commits = commits.groupBy("batch_id", "whole").agg(F.max(F.struct("latest", "totals")).alias("c"))
    start = commits.where("whole").agg(F.max("batch_id")).first()[0]
    if start is not None:
        commits = commits.where((F.col("batch_id") > start) | (F.col("whole") & (F.col("batch_id") == start)))
    return commits.select("c.*").collect()  # at most one row per batch since the tables were summed up


def _read(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _latest(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame:
    return latest_per_id(_read(spark, LATEST_SCHEMA, [c.latest for c in _folders(spark, paths)]))


def latest_rows(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame:
    """The latest delivered row per id over all applied batches; empty before the first."""
    return _latest(spark, paths).select(*LATEST_COLUMNS)


def store_day_totals(spark: SparkSession, paths: FeedStreamPaths) -> DataFrame:
    """Current totals per (date, store); a store-day whose rows all moved elsewhere is left out."""
    return _sum_totals(_read(spark, TOTALS_SCHEMA, [c.totals for c in _folders(spark, paths)])).where("n_rows > 0")


def _commit(spark: SparkSession, paths: FeedStreamPaths, batch_id: int, whole: bool, latest: DataFrame, totals) -> None:
    """Write both tables, then name them in one file that appears whole or not at all."""
    folders = [paths.new_folder(name, batch_id) for name in ("latest", "totals")]
    written = write_table(latest, "latest", folders[0])
    write_table(totals(written), "totals", folders[1])
    spark.createDataFrame([(batch_id, whole, *folders)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(paths.commits)


def _apply_batch(paths: FeedStreamPaths, compact_every: int):
    def apply(parsed: DataFrame, batch_id: int) -> None:
        spark = parsed.sparkSession
        arrived = write_table(latest_per_id(parsed), "arrived", paths.new_folder("arrived", batch_id))
        # A batch applied again after a stop does not see what it committed before.
        known = _read(spark, LATEST_SCHEMA, [c.latest for c in _folders(spark, paths, before=batch_id)])
        _commit(spark, paths, batch_id, False, latest_changes(arrived, known), total_changes)
        if (batch_id + 1) % compact_every == 0:
            # Totals are summed anew from the latest rows, so rounding errors do not add up.
            _commit(spark, paths, batch_id, True, _latest(spark, paths), totals_of)
    return apply


def start_feed_stream(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the two streaming queries (quarantine, latest rows) over ``landing_dir``.

    Returns the started queries and the folders; with ``available_now`` the
    queries stop by themselves once every landed file is applied.
    """
    paths = FeedStreamPaths(root.rstrip("/"))
    lines = read_landing(spark, landing_dir, max_files_per_trigger)
    classified = classify_feed_lines(lines)
    rejects = classified.where(F.col("outcome") == "rejected").select(
        "file_name", "line_no", "received_at", "line", "reason")
    parsed = classified.where(F.col("outcome") == "parsed").select(*ORDER_FIELDS, *FEED_FIELDS)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")

    q_rejects = trig(rejects.writeStream.format("parquet").option("path", paths.rejects)
                     .option("checkpointLocation", paths.rejects_checkpoint)).start()
    q_latest = trig(parsed.writeStream
                    .option("checkpointLocation", paths.latest_checkpoint)
                    .foreachBatch(_apply_batch(paths, compact_every))).start()
    return [q_rejects, q_latest], paths


def run_feed_stream(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int | None = None,
                    compact_every: int = COMPACT_EVERY) -> FeedStreamPaths:
    """Apply every file landed so far, then stop; safe to call again after more files land."""
    queries, paths = start_feed_stream(spark, landing_dir, root, max_files_per_trigger, compact_every=compact_every)
    for q in queries:
        q.awaitTermination()
    return paths
