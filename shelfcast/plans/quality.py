"""Data checks the analysis jobs depend on: all-zero columns and broken sales rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import all_zero_flags
from shelfcast.session import broadcast_if_small, partition_by_rows
from shelfcast.sources.tables import load_tables

CHECKED_TABLES = ("store_sales", "store_transactions", "stores", "oil_prices", "holiday_events")


def all_zero_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric and boolean columns of each table that hold 0 on every row.

    One aggregation pass per table computes the flags of all its columns.
    """
    t = load_tables(spark, base_dir)
    parts = [all_zero_flags(t[name]).select(F.lit(name).alias("table_name"), "column_name", "all_zero")
             for name in CHECKED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _unpivot(row_df: DataFrame, checks: list[str], total: str) -> DataFrame:
    return row_df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("failing_rows"),
                 F.col(total).cast("long").alias("total_rows"))
        for c in checks])).alias("r")).select("r.*")


def store_sales_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the sales and transactions rows that break each data check.

    Copies are first counted per distinct row, on a (date, store_nbr)
    partitioning that the join with the transactions keys reuses, so the fact
    table is shuffled once; each check is then a weighted sum in one pass.
    """
    t = load_tables(spark, base_dir)
    known = broadcast_if_small(t.stores.select("store_nbr", F.lit(True).alias("__known")).distinct())
    priced = broadcast_if_small(t.oil_prices.where(F.col("dcoilwtico").isNotNull())
                                .select("date", F.lit(True).alias("__priced")).distinct())
    tx_keys = (t.store_transactions.select("date", "store_nbr").repartition("date", "store_nbr")
               .distinct().withColumn("__has_tx", F.lit(True)))
    rows = (partition_by_rows(t.store_sales, "date", "store_nbr")
            .groupBy("date", "store_nbr", "id")
            .agg(F.count(F.lit(1)).alias("__n"), F.first("sales").alias("sales"),
                 F.first("onpromotion", ignorenulls=False).alias("onpromotion"),
                 F.count("onpromotion").alias("__promo_set")))
    rows = rows.join(tx_keys, ["date", "store_nbr"], "left")
    rows = rows.join(known, "store_nbr", "left").join(priced, "date", "left")
    n = F.col("__n")

    def w(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    sales = rows.agg(
        F.sum(n).alias("__total"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_row"),
        w(F.col("sales").isNull()).alias("null_sales"),
        w(F.col("__promo_set") == 0).alias("null_onpromotion"),
        w(F.col("sales") < 0).alias("negative_sales"),
        w(F.col("sales") == 0).alias("zero_sales"),
        w(F.col("__known").isNull()).alias("unknown_store"),
        w(F.col("__has_tx").isNull()).alias("no_transactions"),
        w(F.col("__priced").isNull()).alias("no_oil_price"),
    )
    tx = (t.store_transactions.groupBy("date", "store_nbr")
          .agg(F.count(F.lit(1)).alias("__n"), F.count("transactions").alias("__set"))
          .join(known, "store_nbr", "left"))
    n = F.col("__n")
    txr = tx.agg(
        F.sum(n).alias("__total"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_transactions_row"),
        w(F.col("__set") == 0).alias("null_transactions"),
        w(F.col("__known").isNull()).alias("unknown_store_transactions"),
    )
    sales_checks = ["repeated_row", "null_sales", "null_onpromotion", "negative_sales", "zero_sales",
                    "unknown_store", "no_transactions", "no_oil_price"]
    tx_checks = ["repeated_transactions_row", "null_transactions", "unknown_store_transactions"]
    out = _unpivot(sales, sales_checks, "__total").unionByName(_unpivot(txr, tx_checks, "__total"))
    return out.select("check_name", F.coalesce("failing_rows", F.lit(0).cast("long")).alias("failing_rows"),
                      F.coalesce("total_rows", F.lit(0).cast("long")).alias("total_rows"))


STORE_SALES_QUALITY_REPORT_SQL = """
WITH s AS (SELECT * FROM store_sales), t AS (SELECT * FROM store_transactions),
n AS (SELECT count(*) AS total FROM s), m AS (SELECT count(*) AS total FROM t),
c AS (
  SELECT 'repeated_row' AS check_name, (SELECT count(*) FROM s) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)) AS f, 's' AS tb
  UNION ALL SELECT 'null_sales', (SELECT count(*) FROM s WHERE sales IS NULL), 's'
  UNION ALL SELECT 'null_onpromotion', (SELECT count(*) FROM s WHERE onpromotion IS NULL), 's'
  UNION ALL SELECT 'negative_sales', (SELECT count(*) FROM s WHERE sales < 0), 's'
  UNION ALL SELECT 'zero_sales', (SELECT count(*) FROM s WHERE sales = 0), 's'
  UNION ALL SELECT 'unknown_store', (SELECT count(*) FROM s WHERE store_nbr NOT IN (SELECT store_nbr FROM stores)), 's'
  UNION ALL SELECT 'no_transactions', (SELECT count(*) FROM s WHERE NOT EXISTS
      (SELECT 1 FROM t WHERE t.date = s.date AND t.store_nbr = s.store_nbr)), 's'
  UNION ALL SELECT 'no_oil_price', (SELECT count(*) FROM s WHERE NOT EXISTS
      (SELECT 1 FROM oil_prices o WHERE o.date = s.date AND o.dcoilwtico IS NOT NULL)), 's'
  UNION ALL SELECT 'repeated_transactions_row', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)), 't'
  UNION ALL SELECT 'null_transactions', (SELECT count(*) FROM t WHERE transactions IS NULL), 't'
  UNION ALL SELECT 'unknown_store_transactions', (SELECT count(*) FROM t WHERE store_nbr NOT IN (SELECT store_nbr FROM stores)), 't'
)
SELECT check_name, f::BIGINT AS failing_rows,
       (CASE WHEN tb = 's' THEN (SELECT total FROM n) ELSE (SELECT total FROM m) END)::BIGINT AS total_rows
FROM c
"""
