"""The whole pipeline on the smallest tables: every stage keeps the documents' columns and only ever drops rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_narrow_the_corpus(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / str(number)))
        after = spark.read.parquet(str(tmp_path / str(number)))
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        assert 0.7 * docs.count() < after.count() <= docs.count()
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == docs.columns
        docs = after
    assert "token_ids" in docs.columns
