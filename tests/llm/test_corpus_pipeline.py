import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_everything(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, kept, folder)
        assert out.schema.names == docs.schema.names
        assert 0.5 * kept.count() < out.count() <= kept.count()
        kept = out
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == kept.count()
