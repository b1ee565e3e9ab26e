import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for _name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= count
        count = docs.count()
    packed = corpus_pipeline.run(spark, sf_small)
    assert packed.select("doc_id").distinct().count() == count
