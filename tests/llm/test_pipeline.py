import corpus_pipeline


def test_stages_keep_clean_documents_and_end_in_ids(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, tiny))
        after = docs.count()
        assert 0.6 * before < after <= before, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
        before = after
    assert "doc_id" in docs.columns and docs.select("doc_id").distinct().count() == before
