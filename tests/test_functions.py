import datetime as dt

from pyspark.sql import functions as F

from shelfcast.functions.scalar import format_percent, store_name, week_start
from shelfcast.operators.cleaning import remove_zero_sales
from shelfcast.operators.windows import pareto_table


def test_format_percent_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (1.0,), (0.005,)], "x double")
    assert [r[0] for r in df.select(format_percent("x")).collect()] == ["12%", "38%", "100%", "0%"]


def test_pareto_shares_and_running_shares(spark):
    totals = spark.createDataFrame([("a", 4.0), ("b", 3.0), ("c", 1.0)], "family string, sales double")
    rows = pareto_table(totals, "family").orderBy("position").collect()
    assert [r["percent"] for r in rows] == ["50%", "38%", "12%"]
    assert [r["cumulative"] for r in rows] == ["50%", "88%", "100%"]


def test_store_name_and_week_start(spark):
    df = spark.createDataFrame([("Quito", 1, dt.date(2017, 8, 16))], "city string, store_nbr long, d date")
    r = df.select(store_name("city", "store_nbr").alias("n"), week_start("d").alias("w")).first()
    assert r["n"] == "Quito 1" and r["w"] == dt.date(2017, 8, 14)


def test_remove_zero_sales_by_row_and_by_series(spark):
    rows = [(1, 1, "a", 0.0), (2, 1, "a", 5.0), (3, 1, "b", 0.0), (4, 1, "b", 0.0), (5, 1, "c", None)]
    df = spark.createDataFrame(rows, "id long, store_nbr long, family string, sales double")
    assert sorted(r["id"] for r in remove_zero_sales(df).collect()) == [2]
    by_series = remove_zero_sales(df, ("store_nbr", "family")).collect()
    assert sorted(r["id"] for r in by_series) == [1, 2]
    assert df.where(F.col("sales").isNull()).count() == 1
