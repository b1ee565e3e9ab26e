from shelfcast.plans import quality
from tests.sqlcheck import assert_same


def test_quality_report_matches_sql(spark, sf_mid):
    assert_same(quality.store_sales_quality_report(spark, sf_mid), sf_mid,
                quality.STORE_SALES_QUALITY_REPORT_SQL)


def test_quality_report_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(quality.store_sales_quality_report(spark, odd), odd, quality.STORE_SALES_QUALITY_REPORT_SQL)


def test_all_zero_columns(spark, sf_mid):
    got = {(r[0], r[1]): r[2] for r in quality.all_zero_columns(spark, sf_mid).collect()}
    assert got[("store_sales", "sales")] is False
    assert ("stores", "city") not in got
    assert ("holiday_events", "transferred") in got
    assert ("store_sales", "id") in got and ("oil_prices", "dcoilwtico") in got


def test_all_zero_flags_edge_cases(spark):
    from shelfcast.operators.cleaning import all_zero_flags, drop_all_zero_columns
    df = spark.createDataFrame(
        [(0, 0, 1, "0", False), (0, None, -1, "0", False)],
        "a int, b int, c int, d string, e boolean")
    flags = {r[0]: r[1] for r in all_zero_flags(df).collect()}
    assert flags == {"a": True, "b": False, "c": False, "e": True}
    assert drop_all_zero_columns(df).columns == ["b", "c", "d"]
    empty = spark.createDataFrame([], "a int")
    assert {r[0]: r[1] for r in all_zero_flags(empty).collect()} == {"a": False}
    assert drop_all_zero_columns(empty).columns == ["a"]
