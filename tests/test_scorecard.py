from pyspark.sql import functions as F

from shelfcast.plans import enriched
from tests.sqlcheck import assert_same


def test_enriched_sales_matches_sql(spark, sf_small):
    df = enriched.enriched_sales(spark, sf_small)
    assert tuple(df.columns) == enriched.ENRICHED_COLUMNS
    assert_same(df, sf_small, enriched.ENRICHED_SALES_SQL)


def test_store_scorecard_matches_sql(spark, sf_mid):
    assert_same(enriched.store_scorecard(spark, sf_mid), sf_mid, enriched.STORE_SCORECARD_SQL)


def test_scorecard_variants_match_sql(spark, sf_mid):
    assert_same(enriched.scorecard_one_row_per_sale(spark, sf_mid), sf_mid,
                enriched.SCORECARD_ONE_ROW_PER_SALE_SQL)
    assert_same(enriched.state_month_scorecard(spark, sf_mid), sf_mid,
                enriched.STATE_MONTH_SCORECARD_SQL)
    assert_same(enriched.store_rank_in_state(spark, sf_mid), sf_mid, enriched.STORE_RANK_IN_STATE_SQL)
    assert_same(enriched.store_type_performance(spark, sf_mid), sf_mid,
                enriched.STORE_TYPE_PERFORMANCE_SQL)


def _plan_text(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scorecard_plan_is_hash_based_and_pruned(spark, sf_mid):
    t = enriched.load_tables(spark, sf_mid)
    card = enriched.scorecard_frame(enriched.scorecard_rows(t))
    text = _plan_text(card)
    assert "BroadcastHashJoin" in text
    assert "SortAggregate" not in text and "PythonUDF" not in text
    # The fact table scan reads only the columns the scorecard needs.
    assert "ReadSchema: struct<id:bigint,date:date,store_nbr:bigint,sales:double>" in text
    assert enriched.enriched_frame(t).where(F.col("store_nbr").isNull()).count() == 0


def test_rank_within_spans_partitions(spark):
    from shelfcast.operators.windows import rank_within
    rows = [("big", float(v % 50)) for v in range(400)] + [("big", None), ("small", 1.0), ("small", 1.0)]
    df = spark.createDataFrame([(i, s, v) for i, (s, v) in enumerate(rows)], "id long, state string, v double")
    got = {r["id"]: r["r"] for r in rank_within(df, ["state"], "v", "r", partitions=7).collect()}
    for i, (s, v) in enumerate(rows):
        peers = [w for t, w in rows if t == s]
        want = 1 + sum(1 for w in peers if w is not None and (v is None or w > v))
        assert got[i] == want, (i, s, v)
