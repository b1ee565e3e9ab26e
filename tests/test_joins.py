from shelfcast.operators.joins import join_transactions_once, join_with_suffixes


def test_shared_columns_get_suffixes(spark):
    left = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "k int, type string, x double")
    right = spark.createDataFrame([(1, "c", True), (1, "d", False)], "k int, type string, y boolean")
    found = join_with_suffixes(left, right, ["k"])
    assert found.columns == ["k", "type_x", "x", "type_y", "y"]
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1.0, "c", True), (1, "a", 1.0, "d", False)]
    kept = join_with_suffixes(left, right, ["k"], "left", ("", "_store"))
    assert kept.columns == ["k", "type", "x", "type_store", "y"] and kept.count() == 3


def test_a_long_history_gets_more_partitions(spark, monkeypatch):
    """Merged by their compressed size, they would put many million sales rows in one task."""
    monkeypatch.setattr("shelfcast.session.ROWS_PER_TASK", 10)
    sales = spark.range(300).selectExpr(
        "id", "date_add(DATE'2016-01-01', int(id % 50)) AS date", "id % 3 AS store_nbr", "'A' AS family", "1.0D AS sales")
    transactions = sales.selectExpr("date", "store_nbr", "7L AS transactions").where("store_nbr < 2").distinct()
    joined = join_transactions_once(sales.unionByName(sales), transactions)
    assert joined.rdd.getNumPartitions() == 60 and joined.count() == 200
