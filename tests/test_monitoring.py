import os
from datetime import date, timedelta

from shelfcast.plans import monitoring
from tests.sqlcheck import assert_same


def test_unusual_sales(spark, sf_mid):
    found = monitoring.unusual_sales(spark, sf_mid)
    assert found.count() > 0
    assert_same(found, sf_mid, monitoring.UNUSUAL_SALES_SQL)


def test_like_for_like_growth(spark, sf_mid):
    assert_same(monitoring.like_for_like_growth(spark, sf_mid), sf_mid, monitoring.LIKE_FOR_LIKE_GROWTH_SQL)


def test_no_sales_give_no_growth(spark, sf_small):
    stores = spark.read.parquet(os.path.join(sf_small, "stores.parquet"))
    sales = spark.read.parquet(os.path.join(sf_small, "store_sales.parquet")).where("false")
    assert monitoring.comparable_growth(sales, stores).count() == monitoring.unusual_rows(sales).count() == 0


def test_baselines_are_sorted_once_as_plain_numbers(spark, capsys):
    days = [(i, date(2017, 1, 1) + timedelta(days=i), 1, "BREAD", float(i % 5)) for i in range(20)] + [
        (20, date(2017, 1, 21), 1, "BREAD", 5000.0)]
    found = monitoring.unusual_rows(spark.createDataFrame(days, "id long, date date, store_nbr long, family string, sales double"))
    found.explain("extended")
    plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert "array_sort(" not in plan and plan.count("sort_array(") == 2
    assert [(r.id, round(r.usual_sales, 9)) for r in found.collect()] == [(20, 2.0)]
