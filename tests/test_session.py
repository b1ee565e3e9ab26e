from shelfcast import session


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    rows = spark.range(5000)
    assert session.partition_by_rows(rows, "id").rdd.getNumPartitions() == 50
    assert session.partition_by_rows(rows, "id", rows=1200).rdd.getNumPartitions() == 12
    assert session.partition_by_rows(rows, "id").count() == 5000
