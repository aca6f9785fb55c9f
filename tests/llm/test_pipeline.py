"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_shrink_the_corpus(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "taken"]
    assert 0 < mixed.count() < docs.count()
    assert mixed.where("text RLIKE 'password=[0-9a-f]{8}'").isEmpty()


def test_documents_without_an_id_are_decontaminated(spark, scratch_dir):
    item = "one two three four five six seven"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"see {item} here"), (None, "plain"), (2, None), (3, item)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir).collect()
    assert {tuple(r) for r in kept} == {(None, "plain"), (2, None)}


def test_stages_keep_columns_with_names_used_inside(spark, scratch_dir):
    spark.createDataFrame([(1, "one two three four five six")], "item_id bigint, text string").write.parquet(f"{scratch_dir}/columns/benchmark.parquet")
    docs = spark.createDataFrame([(1, "plain", "a", "b")], "doc_id bigint, text string, _digest string, digest string")
    for stage in (corpus_pipeline.drop_contaminated, corpus_pipeline.hide_secrets):
        got = stage(spark, docs, f"{scratch_dir}/columns")
        assert got.columns == docs.columns and got.collect() == docs.collect()
