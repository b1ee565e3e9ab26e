"""Watching the sales history: rows far from what a store usually sells, and growth on comparable days.

Both jobs read the history with all deliveries merged in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.aggregates import sum_or_zero
from shelfcast.plans.feed import UPSERT_SALES_FROM_FEED_SQL, merge_feed
from shelfcast.session import broadcast_if_small, materialize
from shelfcast.sources.feed import parsed_rows
from shelfcast.sources.tables import Tables, load_tables

BASELINE_DAYS = 56
LEAST_BASELINE_ROWS = 14
UNUSUAL_SCORE = 3.5
NORMAL_DEVIATION = 0.6745   # median distance from the mean of a normal distribution, in standard deviations
YEAR_OF_WEEKS = 364         # the same weekday a year before


def merged_sales(t: Tables) -> DataFrame:
    return merge_feed(t.store_sales, parsed_rows(t.sales_feed))


def _with_median(df: DataFrame, name: str, values: Column) -> DataFrame:
    """Add the median of a non-empty array; the mean of the middle two for an even number of values.

    The array is sorted once, and by ``sort_array``, which sorts plain numbers
    where ``array_sort`` calls a comparison for each pair.
    """
    df = _computed_once(df, "ordered", F.sort_array(values))
    ordered, n = F.col("ordered"), F.size("ordered")
    median = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    return _computed_once(df, name, median).drop("ordered")


def _computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column by a generator, so that later filters and expressions don't repeat its computation."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def unusual_rows(sales: DataFrame) -> DataFrame:
    """Rows whose logarithm of sales lies far from the median of the same series' previous 56 days.

    The distance is measured in robust standard deviations of these days.  A row
    with fewer than 14 rows before it, or whose baseline has no spread, is not
    judged.  A window never holds more than one series' rows of 56 days.
    """
    rows = sales.where("sales IS NOT NULL").withColumn("x", F.log1p(F.greatest("sales", F.lit(0.0))))
    before = Window.partitionBy("store_nbr", "family").orderBy(F.unix_date("date")).rangeBetween(-BASELINE_DAYS, -1)
    judged = rows.withColumn("baseline", F.collect_list("x").over(before)).where(F.size("baseline") >= LEAST_BASELINE_ROWS)
    judged = _with_median(judged, "m", F.col("baseline"))
    judged = _with_median(judged, "d", F.transform("baseline", lambda x: F.abs(x - F.col("m")))).where("d > 0")
    return judged.withColumn("score", NORMAL_DEVIATION * (F.col("x") - F.col("m")) / F.col("d")).where(
        F.abs("score") > UNUSUAL_SCORE).select(
        "id", "date", "store_nbr", "family", "sales", F.expm1("m").alias("usual_sales"), "score")


def unusual_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows to look at before they reach reports and forecasts: empty shelves, booking errors."""
    return unusual_rows(merged_sales(load_tables(spark, base_dir)))


def comparable_growth(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per state and month against the same weekdays a year before, split by where stores traded.

    Every store-day counts once as itself and once, 364 days on, as the day to
    compare with, so one aggregation brings both together.
    """
    known = broadcast_if_small(stores.select("store_nbr", "state"))
    days = materialize(sales.join(known, "store_nbr").groupBy("state", "store_nbr", "date").agg(
        sum_or_zero("sales").alias("sales")), "store_day_sales")
    first, last = days.agg(F.min("date"), F.max("date")).first()
    none = F.lit(None).cast("double")
    both = days.select("state", "store_nbr", "date", F.col("sales").alias("now"), none.alias("before")).unionByName(
        days.select("state", "store_nbr", F.date_add("date", YEAR_OF_WEEKS).alias("date"), none.alias("now"),
                    F.col("sales").alias("before")))
    pairs = both.where(F.col("date").between(F.date_add(F.lit(first).cast("date"), YEAR_OF_WEEKS), F.lit(last).cast("date"))).groupBy(
        "state", "store_nbr", "date").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    traded_twice = F.col("now").isNotNull() & F.col("before").isNotNull()

    def total(value: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0.0))

    sums = pairs.groupBy("state", F.trunc("date", "month").alias("month")).agg(
        total("now", traded_twice).alias("comparable_sales"), total("before", traded_twice).alias("year_before_sales"),
        total("now", F.col("before").isNull()).alias("new_sales"), total("before", F.col("now").isNull()).alias("lost_sales"))
    growth = F.when(F.col("year_before_sales") != 0, F.col("comparable_sales") / F.col("year_before_sales") - 1)
    return sums.select("state", "month", "comparable_sales", "year_before_sales", growth.alias("growth"), "new_sales", "lost_sales")


def like_for_like_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth per state and month on days that stores traded in both years, apart from openings and closures."""
    t = load_tables(spark, base_dir)
    return comparable_growth(merged_sales(t), t.stores)


UNUSUAL_SALES_SQL = f"""
WITH s AS (SELECT *, ln(1 + greatest(sales, 0)) AS x FROM ({UPSERT_SALES_FROM_FEED_SQL}) WHERE sales IS NOT NULL),
b AS (SELECT *, count(*) OVER w AS n, median(x) OVER w AS m, mad(x) OVER w AS d FROM s
      WINDOW w AS (PARTITION BY store_nbr, family ORDER BY date
                   RANGE BETWEEN INTERVAL 56 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT id, date, store_nbr, family, sales, exp(m) - 1 AS usual_sales, 0.6745 * (x - m) / d AS score
FROM b WHERE n >= 14 AND d > 0 AND abs(0.6745 * (x - m) / d) > 3.5
"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH d AS (SELECT state, store_nbr, date, coalesce(sum(sales), 0) AS sales
           FROM ({UPSERT_SALES_FROM_FEED_SQL}) JOIN stores USING (store_nbr) GROUP BY ALL),
p AS (SELECT coalesce(a.state, b.state) AS state, coalesce(a.date, b.date + 364) AS date, a.sales AS now, b.sales AS before
      FROM d a FULL JOIN d b ON a.store_nbr = b.store_nbr AND a.date = b.date + 364),
s AS (SELECT state, date_trunc('month', date)::DATE AS month,
             coalesce(sum(now) FILTER (WHERE before IS NOT NULL), 0) AS comparable_sales,
             coalesce(sum(before) FILTER (WHERE now IS NOT NULL), 0) AS year_before_sales,
             coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS new_sales,
             coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS lost_sales
      FROM p WHERE date BETWEEN (SELECT min(date) + 364 FROM d) AND (SELECT max(date) FROM d) GROUP BY ALL)
SELECT state, month, comparable_sales, year_before_sales,
       CASE WHEN year_before_sales <> 0 THEN comparable_sales / year_before_sales - 1 END AS growth, new_sales, lost_sales
FROM s
"""
