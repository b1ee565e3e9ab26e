import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.session import new_output_path
from shelfcast.sources.schemas import SALES_FEED
from shelfcast.streaming import feed_stream
from shelfcast.streaming.feed_stream import latest_rows, run_feed_stream, store_day_totals

# Made-up deliveries: corrections, a re-sent file, a late older row, a row that moves to another day, odd values.
FILES = [
    ("a", 1, ["1,2017-08-01,5,BOOKS,2.5,1", '2,2017-08-01,5,"LIQUOR,WINE,BEER",4,', "3,2017-08-02,6,BOOKS,,"]),
    ("b", 3, ["1,2017-08-01,5,BOOKS,7.25,2", "4,2017-08-03,9,PRODUCE,1.1,0", "9,2017-13-01,5,BOOKS,1,1"]),
    ("c", 2, ["1,2017-08-01,5,BOOKS,100,9"]),
    ("d", 4, ["1,2017-08-01,5,BOOKS,7.25,2", "4,2017-08-03,9,PRODUCE,1.1,0", "9,2017-13-01,5,BOOKS,1,1"]),
    ("e", 5, ["4,2017-08-04,9,PRODUCE,3,0", "3,2017-08-02,6,BOOKS,1,", "3,2017-08-02,6,BOOKS,2,"]),
]
DAYS = {(dt.date(2017, 8, 1), 5, 2, 11.25, 2), (dt.date(2017, 8, 2), 6, 1, 2.0, 0), (dt.date(2017, 8, 4), 9, 1, 3.0, 0)}


def land(spark, landing, files):
    for name, day, lines in files:
        rows = [(name, i, dt.datetime(2017, 8, 10 + day), line) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, SALES_FEED).coalesce(1).write.mode("append").parquet(landing)


def totals(spark, paths):
    return {(r.date, r.store_nbr, r.n_rows, round(r.sales, 9), r.onpromotion) for r in store_day_totals(spark, paths).collect()}


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_corrections_replace_values_in_totals(spark, files_per_batch):
    root = new_output_path(spark, "stream_test")
    land(spark, f"{root}/landing", FILES)
    paths = run_feed_stream(spark, f"{root}/landing", root, files_per_batch, compact_every=2)
    assert totals(spark, paths) == DAYS
    assert {(r.id, r.sales, r.file_name) for r in latest_rows(spark, paths).collect()} == {
        (1, 7.25, "d"), (2, 4.0, "a"), (3, 2.0, "e"), (4, 3.0, "e")}
    assert spark.read.parquet(paths.rejects).count() == 2


def test_stopped_batch_is_applied_once(spark, monkeypatch):
    root = new_output_path(spark, "stream_test")
    land(spark, f"{root}/landing", FILES[:2])
    run_feed_stream(spark, f"{root}/landing", root)
    land(spark, f"{root}/landing", FILES[2:])
    commit = feed_stream._commit

    def commit_and_stop(*args):
        commit(*args)
        raise RuntimeError("stopped after the commit")

    monkeypatch.setattr(feed_stream, "_commit", commit_and_stop)
    with pytest.raises(Exception, match="stopped after the commit"):
        run_feed_stream(spark, f"{root}/landing", root)
    monkeypatch.setattr(feed_stream, "_commit", commit)
    paths = run_feed_stream(spark, f"{root}/landing", root)
    commits = spark.read.parquet(paths.commits)
    assert commits.count() > commits.select("batch_id").distinct().count()
    assert totals(spark, paths) == DAYS


def test_changes_name_the_row_they_replace(spark):
    """A batch compares its rows with the known ones of the same ids in one join."""
    def rows(*values):  # made-up rows of one store-day: id, sales, day of arrival
        return spark.createDataFrame([(i, dt.date(2017, 8, 1), 5, "BOOKS", sales, 0, dt.datetime(2017, 8, day), "f", 1)
                                      for i, sales, day in values], feed_stream.LATEST_SCHEMA)

    changes = feed_stream.latest_changes(rows((1, 2.0, 5), (2, 3.0, 5), (3, 4.0, 2)), rows((1, 1.0, 3), (1, 9.0, 4), (3, 8.0, 3), (7, 1.0, 1)))
    assert {(r.id, r.sales, r.replaced and r.replaced.sales) for r in changes.collect()} == {(1, 2.0, 9.0), (2, 3.0, None)}


def test_empty_landing_folder_gives_empty_tables(spark):
    root = new_output_path(spark, "stream_test")
    spark.createDataFrame([], SALES_FEED).write.parquet(f"{root}/landing")
    paths = run_feed_stream(spark, f"{root}/landing", root)
    assert latest_rows(spark, paths).count() == store_day_totals(spark, paths).count() == 0


def test_batch_changes_hold_only_touched_days(spark):
    root = new_output_path(spark, "stream_test")
    land(spark, f"{root}/landing", FILES[:2])
    run_feed_stream(spark, f"{root}/landing", root)
    land(spark, f"{root}/landing", FILES[3:4])  # sent again: nothing changes
    paths = run_feed_stream(spark, f"{root}/landing", root)
    last = spark.read.parquet(paths.commits).orderBy(F.desc("batch_id")).first()
    assert spark.read.parquet(last.totals).count() == 0


def test_batches_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(feed_stream, "BATCH_BYTES", 1)
    root = new_output_path(spark, "stream_test")
    land(spark, f"{root}/landing", FILES[:3])
    paths = run_feed_stream(spark, f"{root}/landing", root)
    assert spark.read.parquet(paths.commits).count() == 3
