"""Grouped aggregates.  Every one is a hash aggregate with map-side partial
aggregation, so a hot key is combined before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def sum_or_zero(col: str, dtype: str = "double"):
    """Sum ignoring NULLs, 0 when every value is NULL."""
    return F.coalesce(F.sum(col).cast(dtype), F.lit(0).cast(dtype))


def store_means(enriched: DataFrame, measures: Sequence[str] = ("transactions", "sales"),
                by: Sequence[str] = ("store_nbr", "state")) -> DataFrame:
    """Mean of each measure per store over the given rows, NULLs ignored (one pass for all measures)."""
    return enriched.groupBy(*by).agg(*[F.avg(m).alias(m) for m in measures])


def attach_group_mean(df: DataFrame, value: str, group: Sequence[str], alias: str) -> DataFrame:
    """Add the unweighted mean of ``value`` within each group as ``alias``.

    The means are a small aggregate joined back to the rows; unlike a window
    over the group it never puts a large group into one task.
    """
    means = (df.where(F.col(value).isNotNull())
             .groupBy(*group).agg(F.avg(value).alias(alias)))
    return df.join(means, list(group), "left")


def sales_by(clean: DataFrame, key: str, value: str = "sales") -> DataFrame:
    """Total of ``value`` per ``key``; NULL keys are dropped, an all-NULL group sums to 0."""
    return (clean.where(F.col(key).isNotNull())
            .groupBy(key).agg(sum_or_zero(value).alias(value)))


def daily_family_totals(clean: DataFrame) -> DataFrame:
    """Per (date, family): summed sales and promotions, and the number of input rows."""
    return clean.groupBy("date", "family").agg(
        sum_or_zero("sales").alias("sales"),
        sum_or_zero("onpromotion", "long").alias("onpromotion"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column with their 1-based position."""
    vals = df.select(col).where(F.col(col).isNotNull()).distinct()
    # A vocabulary is small (one row per category), so one ordered partition is fine.
    return vals.withColumn("position", F.row_number().over(Window.orderBy(F.col(col).asc())))
