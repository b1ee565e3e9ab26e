from pyspark.sql import functions as F

from shelfcast.operators.windows import rank_within


def test_rank_within_one_large_group_with_ties(spark):
    rows = spark.range(600_000).select(F.lit("a").alias("state"), (F.col("id") / 2).cast("long").alias("sales"))
    ranked = rank_within(rows, ["state"], "sales", "rank")
    # Values come in pairs: the pair of value v has 599,998 - 2 v rows above it.
    wrong = ranked.where(F.col("rank") != 599_999 - 2 * F.col("sales"))
    assert ranked.count() == 600_000 and wrong.count() == 0
