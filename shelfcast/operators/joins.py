"""Joins of the sales fact table with its dimensions.

Dimension sides are broadcast only after their row count is checked
(``broadcast_if_small``); fact-to-fact joins shuffle on their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import broadcast_if_small, rows_partitions

STORE_ATTRIBUTES = ("city", "state", "store_type", "store_cluster")
HOLIDAY_ATTRIBUTES = ("holiday_type", "locale", "locale_name", "description", "transferred")


def store_dimension(stores: DataFrame) -> DataFrame:
    """Stores with the format and the chain's grouping renamed to ``store_type`` / ``store_cluster``."""
    return stores.select("store_nbr", "city", "state",
                         F.col("type").alias("store_type"), F.col("cluster").alias("store_cluster"))


def holiday_dimension(holidays: DataFrame) -> DataFrame:
    """Holidays with the kind renamed to ``holiday_type``."""
    return holidays.select("date", F.col("type").alias("holiday_type"), "locale",
                           "locale_name", "description", "transferred")


def join_stores(sales: DataFrame, stores: DataFrame, cols: Sequence[str] = STORE_ATTRIBUTES) -> DataFrame:
    """Inner join on ``store_nbr``: rows of unknown stores drop, store attributes are added."""
    dim = store_dimension(stores).select("store_nbr", *cols)
    return sales.join(broadcast_if_small(dim), "store_nbr", "inner")


def lookup_store_attributes(df: DataFrame, stores: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join to a projection of the raw store table (e.g. ``state`` or ``city, state``)."""
    dim = stores.select("store_nbr", *cols)
    return df.join(broadcast_if_small(dim), "store_nbr", "inner")


def join_transactions(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Inner join on (store, date): store-days without a transactions row vanish.

    Both sides grow with the data, so this is a shuffle join on its keys.
    """
    return sales.join(transactions.select("date", "store_nbr", "transactions"),
                      ["date", "store_nbr"], "inner")


def join_transactions_once(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Remove copies from both sides and inner-join them on (date, store_nbr) with one shuffle.

    ``sales`` is any projection of the sales rows that keeps ``id`` (copies
    share their id, so its distinct rows are one per id).  Both sides are
    hash-partitioned on (date, store_nbr); that partitioning also satisfies
    the de-duplication, so the fact table crosses the network once for both
    steps.  A (date, store) key holds at most one row per product family, so no
    key is hot, and a long history gets partitions that a task holds in memory.
    """
    if "id" not in sales.columns:
        raise KeyError("sales rows must keep their id")
    partitions = rows_partitions(sales.sparkSession, sales.count())
    numbered = (partitions,) if partitions else ()
    left = sales.repartition(*numbered, "date", "store_nbr").distinct()
    right = (transactions.select("date", "store_nbr", "transactions")
             .repartition(*numbered, "date", "store_nbr").distinct())
    return join_transactions(left, right)


def join_holidays(sales: DataFrame, holidays: DataFrame, one_per_date: bool = False) -> DataFrame:
    """Left join on ``date`` alone, ignoring locale and whether the holiday moved.

    A date with n holiday rows repeats each sales row n times; a date with none
    keeps one row with NULL holiday columns.  ``one_per_date=True`` keeps only
    the first holiday row of each date (by type, then description) so that
    sums are not inflated.
    """
    dim = holiday_dimension(holidays)
    if one_per_date:
        first = F.min(F.struct(*[F.col(c) for c in ("holiday_type", "description", "locale",
                                                    "locale_name", "transferred")])).alias("h")
        dim = dim.groupBy("date").agg(first).select(
            "date", "h.holiday_type", "h.locale", "h.locale_name", "h.description", "h.transferred")
    return sales.join(broadcast_if_small(dim), "date", "left")


def join_oil_left(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Left join on ``date``: weekends and unpriced days keep a NULL price."""
    return sales.join(broadcast_if_small(oil.select("date", "dcoilwtico")), "date", "left")


def join_oil_inner(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Inner join on ``date``; oil has weekdays only, so every weekend row goes."""
    return sales.join(broadcast_if_small(oil.select("date", "dcoilwtico")), "date", "inner")


def join_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join, renaming non-key columns that both sides have with the given suffixes."""
    overlap = [c for c in left.columns if c in right.columns and c not in on]
    lmap = {c: c + suffixes[0] for c in overlap if suffixes[0]}
    rmap = {c: c + suffixes[1] for c in overlap if suffixes[1]}
    if lmap:
        left = left.withColumnsRenamed(lmap)
    if rmap:
        right = right.withColumnsRenamed(rmap)
    return left.join(right, list(on), how)
