"""Window operators: shares, running shares, ranks and day-over-day differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfcast.functions.scalar import format_percent
from shelfcast.session import write_table


def pareto_table(totals: DataFrame, key: str, value: str = "sales") -> DataFrame:
    """Rank categories by ``value``, largest first, with share and running share.

    ``totals`` has one row per category (a few dozen rows), so the single
    ordered window partition holds only that small table.  Ties are broken by
    the category, shares accumulate in a ROWS frame before they are rounded.
    Columns: position, key, value, share, cumulative_share, percent, cumulative.
    """
    order = Window.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grand = Window.partitionBy()
    out = (totals
           .withColumn("position", F.row_number().over(order))
           .withColumn("__total", F.sum(value).over(grand))
           .withColumn("share", F.try_divide(F.col(value), F.col("__total")))
           .withColumn("cumulative_share", F.try_divide(F.sum(value).over(running), F.col("__total"))))
    return out.select(
        F.col("position").cast("int"), key, value, "share", "cumulative_share",
        format_percent("share").alias("percent"),
        format_percent("cumulative_share").alias("cumulative"),
    )


def first_difference(series: DataFrame, keys: Sequence[str], value: str = "sales",
                     out: str = "diff") -> DataFrame:
    """Each value minus the previous day's value of the same series; the first day is dropped.

    The window is partitioned by series, and a series holds one row per day.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    prev_date = F.lag("date").over(w)
    prev = F.lag(value).over(w)
    return (series.withColumn("__prev", prev).withColumn("__prev_date", prev_date)
            .where(F.col("__prev_date").isNotNull())
            .withColumn(out, F.col(value) - F.col("__prev"))
            .drop("__prev", "__prev_date"))


def rank_within(df: DataFrame, group: Sequence[str], value: str, out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Competition rank of ``value`` (largest first, NULLs last) within each group, without
    sorting a whole group in one task.

    Rows are range-partitioned by (group, value), so equal keys share a
    partition and a large group spans many partitions.  Each row's rank is its
    rank among the rows of its group in its own partition, plus the number of
    rows of its group in the partitions before (a small table of counts per
    partition and group).
    """
    group = list(group)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism * 2
    order = F.col(value).desc_nulls_last()
    # Written once: range boundaries are sampled, so a second evaluation could place rows differently.
    parted = write_table(df.repartitionByRange(n, *[F.col(g) for g in group], order).withColumn(
        "__pid", F.spark_partition_id()), "range_parts")
    # Each (partition, group) window holds at most one partition's rows.
    local = Window.partitionBy("__pid", *group).orderBy(order)
    ranked = parted.withColumn("__local", F.rank().over(local))
    counts = parted.groupBy("__pid", *group).agg(F.count(F.lit(1)).alias("__n"))
    # One row per (partition, group): the running offset is computed on a small table.
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    out_df = ranked.join(offsets, ["__pid", *group])
    return out_df.withColumn(out, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__pid", "__local", "__offset")
