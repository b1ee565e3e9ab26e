"""The wide daily sales table and the store scorecard built on it.

The wide table keeps one row per sales row and holiday of its date, with the
store's attributes, the day's transactions and the oil price.  The scorecard
compares each store's mean sales with the mean of its state's store means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.scalar import month_start
from shelfcast.operators.aggregates import attach_group_mean, store_means
from shelfcast.operators.cleaning import drop_all_zero_columns, label_performance, unique_rows
from shelfcast.operators.joins import (
    join_holidays,
    join_oil_left,
    join_stores,
    join_transactions_once,
)
from shelfcast.operators.windows import rank_within
from shelfcast.session import write_table
from shelfcast.sources.tables import Tables, load_tables

ENRICHED_COLUMNS = (
    "id", "date", "store_nbr", "family", "sales", "onpromotion", "city", "state", "store_type",
    "store_cluster", "transactions", "holiday_type", "locale", "locale_name", "description",
    "transferred", "dcoilwtico",
)
SCORECARD_COLUMNS = ("store_nbr", "transactions", "sales", "state", "sales_state_avg", "performance")


def unique_sales(t: Tables) -> DataFrame:
    """``store_sales`` with repeated copies removed (copies share their id)."""
    return unique_rows(t.store_sales, ["id"])


def unique_transactions(t: Tables) -> DataFrame:
    """``store_transactions`` with repeated copies removed (copies share date and store)."""
    return unique_rows(t.store_transactions, ["date", "store_nbr"])


def sales_with_store_and_transactions(t: Tables, drop_zero_columns: bool = True,
                                      sales_columns=None, store_columns=None) -> DataFrame:
    """Sales rows of known stores that have a transactions row, one row per sales row.

    The rows are hash-partitioned on (date, store_nbr) once: that partitioning
    serves both the removal of copies and the join with transactions, so the
    fact table crosses the network a single time.
    """
    sales = t.store_sales
    if drop_zero_columns:
        sales = drop_all_zero_columns(sales, keep=("id", "store_nbr", "sales"))
    if sales_columns is not None:
        sales = sales.select("id", "date", "store_nbr", *[c for c in sales_columns if c in sales.columns])
    stores = join_stores(sales, t.stores, store_columns) if store_columns is not None else \
        join_stores(sales, t.stores)
    return join_transactions_once(stores, t.store_transactions)


def enriched_frame(t: Tables, drop_zero_columns: bool = True, sales_columns=None,
                   store_columns=None) -> DataFrame:
    """The wide table as a lazy DataFrame (see ``enriched_sales``).

    ``sales_columns`` / ``store_columns`` narrow the sales and store columns
    carried (id, date and store number always stay): copies are removed with
    a ``distinct`` over the carried columns, so carrying fewer is cheaper.
    """
    base = sales_with_store_and_transactions(t, drop_zero_columns, sales_columns, store_columns)
    wide = join_oil_left(join_holidays(base, t.holiday_events), t.oil_prices)
    return wide.select(*[c for c in ENRICHED_COLUMNS if c in wide.columns])


def enriched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and write the wide daily sales table.

    Each sales row (copies once) of a known store with a transactions row that
    day, repeated once per holiday of its date (holidays match on date alone,
    ignoring locale and whether they moved), with the oil price of the date
    (NULL on weekends and unpriced days).  Numeric sales columns that are 0 on
    every row are dropped.
    """
    return write_table(enriched_frame(load_tables(spark, base_dir)), "enriched_sales")


def scorecard_frame(enriched: DataFrame) -> DataFrame:
    """Per store: mean transactions and sales over its wide rows, the state's mean of store means, High/Low.

    Every wide row counts, so a day weighs by its family rows times its holiday
    rows.  The state average is a small aggregate joined back, not a window, so
    a state with a third of the stores does not land in one task.
    """
    means = store_means(enriched.where(F.col("store_nbr").isNotNull()))
    card = attach_group_mean(means, "sales", ["state"], "sales_state_avg")
    return card.select(
        "store_nbr", "transactions", "sales", "state", "sales_state_avg",
        label_performance("sales", "sales_state_avg").alias("performance"),
    )


def scorecard_rows(t: Tables) -> DataFrame:
    """The wide rows the scorecard reads: every holiday copy, only the columns it needs."""
    return enriched_frame(t, drop_zero_columns=False, sales_columns=("sales",), store_columns=("state",))


def store_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stores sell more than their state's average?  Writes and returns the scorecard."""
    return write_table(scorecard_frame(scorecard_rows(load_tables(spark, base_dir))), "store_scorecard")


def scorecard_one_row_per_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scorecard with each sales row counted once, however many holidays fall on its date.

    The holiday and oil joins only repeat or widen rows, so they are left out.
    """
    t = load_tables(spark, base_dir)
    return scorecard_frame(sales_with_store_and_transactions(t, drop_zero_columns=False, sales_columns=("sales",),
                                                             store_columns=("state",)))


def state_month_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store and month: mean transactions and sales over its wide rows, against the state's mean that month."""
    e = scorecard_rows(load_tables(spark, base_dir)).withColumn("month", month_start("date"))
    means = store_means(e, by=("store_nbr", "state", "month"))
    card = attach_group_mean(means, "sales", ["state", "month"], "sales_state_avg")
    return card.select(
        "store_nbr", "month", "state", "transactions", "sales", "sales_state_avg",
        label_performance("sales", "sales_state_avg").alias("performance"),
    )


def store_rank_in_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank each store within its state by scorecard mean sales (ties share a rank, NULL last).

    The rank is computed over range partitions, so a state holding a third of
    all stores is not sorted in one task; the store count per state is a small
    aggregate joined back.  The scorecard is written first, so both read the sales
    history once.
    """
    card = store_scorecard(spark, base_dir)
    ranked = rank_within(card.select("store_nbr", "state", "sales"), ["state"], "sales", "rank_in_state")
    sizes = card.groupBy("state").agg(F.count(F.lit(1)).alias("stores_in_state"))
    return ranked.join(sizes, "state").select("store_nbr", "state", "sales", "rank_in_state",
                                              "stores_in_state")


def store_type_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of High-performing stores per store format and state."""
    t = load_tables(spark, base_dir)
    card = scorecard_frame(scorecard_rows(t))
    typed = card.join(t.stores.select("store_nbr", F.col("type").alias("store_type")), "store_nbr")
    return typed.groupBy("store_type", "state").agg(
        F.count(F.lit(1)).alias("stores"),
        F.count(F.when(F.col("performance") == "High", 1)).alias("high"),
        F.avg("sales").alias("mean_sales"),
    ).select("store_type", "state", "stores", "high",
             (F.col("high") / F.col("stores")).alias("high_share"), "mean_sales")


ENRICHED_SALES_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
     t AS (SELECT DISTINCT * FROM store_transactions)
SELECT s.id, s.date, s.store_nbr, s.family, s.sales, s.onpromotion,
       st.city, st.state, st.type AS store_type, st.cluster AS store_cluster,
       t.transactions, h.type AS holiday_type, h.locale, h.locale_name, h.description,
       h.transferred, o.dcoilwtico
FROM s
JOIN stores st ON st.store_nbr = s.store_nbr
JOIN t ON t.date = s.date AND t.store_nbr = s.store_nbr
LEFT JOIN holiday_events h ON h.date = s.date
LEFT JOIN oil_prices o ON o.date = s.date
"""

STORE_SCORECARD_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL}),
m AS (SELECT store_nbr, state, avg(transactions) AS transactions, avg(sales) AS sales
      FROM e GROUP BY store_nbr, state),
a AS (SELECT state, avg(sales) AS sales_state_avg FROM m GROUP BY state)
SELECT m.store_nbr, m.transactions, m.sales, m.state, a.sales_state_avg,
       CASE WHEN m.sales > a.sales_state_avg THEN 'High' ELSE 'Low' END AS performance
FROM m LEFT JOIN a ON a.state = m.state
"""

SCORECARD_ONE_ROW_PER_SALE_SQL = """
WITH s AS (SELECT DISTINCT * FROM store_sales),
     t AS (SELECT DISTINCT * FROM store_transactions),
e AS (SELECT s.store_nbr, st.state, s.sales, t.transactions FROM s
      JOIN stores st ON st.store_nbr = s.store_nbr
      JOIN t ON t.date = s.date AND t.store_nbr = s.store_nbr),
m AS (SELECT store_nbr, state, avg(transactions) AS transactions, avg(sales) AS sales
      FROM e GROUP BY store_nbr, state),
a AS (SELECT state, avg(sales) AS sales_state_avg FROM m GROUP BY state)
SELECT m.store_nbr, m.transactions, m.sales, m.state, a.sales_state_avg,
       CASE WHEN m.sales > a.sales_state_avg THEN 'High' ELSE 'Low' END AS performance
FROM m LEFT JOIN a ON a.state = m.state
"""

STATE_MONTH_SCORECARD_SQL = f"""
WITH e AS ({ENRICHED_SALES_SQL}),
m AS (SELECT store_nbr, state, date_trunc('month', date)::DATE AS month,
             avg(transactions) AS transactions, avg(sales) AS sales
      FROM e GROUP BY ALL),
a AS (SELECT state, month, avg(sales) AS sales_state_avg FROM m GROUP BY state, month)
SELECT m.store_nbr, m.month, m.state, m.transactions, m.sales, a.sales_state_avg,
       CASE WHEN m.sales > a.sales_state_avg THEN 'High' ELSE 'Low' END AS performance
FROM m LEFT JOIN a ON a.state = m.state AND a.month = m.month
"""

STORE_RANK_IN_STATE_SQL = f"""
WITH c AS ({STORE_SCORECARD_SQL})
SELECT store_nbr, state, sales,
       CAST(rank() OVER (PARTITION BY state ORDER BY sales DESC NULLS LAST) AS INTEGER) AS rank_in_state,
       count(*) OVER (PARTITION BY state) AS stores_in_state
FROM c
"""

STORE_TYPE_PERFORMANCE_SQL = f"""
WITH c AS ({STORE_SCORECARD_SQL})
SELECT st.type AS store_type, c.state, count(*) AS stores,
       count(*) FILTER (WHERE performance = 'High') AS high,
       count(*) FILTER (WHERE performance = 'High') / count(*) AS high_share,
       avg(c.sales) AS mean_sales
FROM c JOIN stores st ON st.store_nbr = c.store_nbr
GROUP BY st.type, c.state
"""
