"""Contiguous shards of near-equal byte size, cut by global prefix sums.

Rows are put in key order over range partitions; each partition's byte and row
totals give the sums before it, and a row's shard follows from the position of
its middle byte in the whole corpus.  A shard is off its target by at most half
a document at each end.  No task sees more than one partition's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.text_arrays import read_documents
from shelfcast.session import write_table

SHARDS = 24
ROW_OVERHEAD = 8  # bytes each record needs beside its text


def assign_byte_shards(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards-1, contiguous in ``key`` order) and ``slot`` (position in the shard).

    ``rows`` holds the key, an integer ``size`` and any other columns but
    ``shard`` and ``slot``.  Equal keys stay next to each other; null keys come
    first; an empty table gives an empty table.  With fewer rows than shards
    some shards stay empty.
    """
    others = [c for c in rows.columns if c != key]
    order = [F.col(c) for c in (key, *others)]
    placed = write_table(rows.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "sized_rows")
    parts = placed.groupBy("__part").agg(F.sum(size).alias("__bytes"), F.count("*").alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = parts.select(  # one row per partition
        "__part",
        F.coalesce(F.sum("__bytes").over(earlier), F.lit(0)).alias("__bytes_before"),
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__rows_before"),
        F.sum("__bytes").over(everything).alias("__all_bytes"))
    inside = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("__bytes_before") + F.col("__upto") - F.col(size) / 2
    numbered = (
        placed.withColumn("__upto", F.sum(size).over(inside)).withColumn("__nth", F.count("*").over(inside))
        .join(F.broadcast(starts), "__part")
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle / F.col("__all_bytes") * shards)).cast("int"))
        .withColumn("__row", F.col("__rows_before") + F.col("__nth") - 1))
    numbered = write_table(numbered.select(key, *others, "shard", "__row"), "numbered_rows")
    first = numbered.groupBy("shard").agg(F.min("__row").alias("__first"))  # one row per shard
    return numbered.join(F.broadcast(first), "shard").select(
        key, *others, "shard", (F.col("__row") - F.col("__first")).alias("slot"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near-equal bytes, in document order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_byte_shards(rows, "doc_id", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
