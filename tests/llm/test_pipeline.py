import corpus_pipeline


def test_stages_keep_the_columns_and_the_last_one_encodes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0 < docs.count() < before
    assert corpus_pipeline.run(spark, folder).where("token_ids is null").count() == 0
