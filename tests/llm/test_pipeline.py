"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_pass_on_what_they_keep(spark, odd_docs):
    docs = odd_docs
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == odd_docs.columns
        docs = spark.createDataFrame(left.collect(), odd_docs.schema)
        counts.append(docs.count())
    assert counts[0] < odd_docs.count() and counts[1] < counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_writes_and_rereads_every_stage(spark, odd_docs):
    folder = tempfile.mkdtemp(prefix="corpus-")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).where("length > 0").count() > 10


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, odd_docs, monkeypatch):
    folder = tempfile.mkdtemp(prefix="corpus-")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    called = []

    def stage(name, works=True):
        def of(spark, docs, folder):
            called.append(name)
            return docs if works else 1 / 0

        return name, of

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", works=False)])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, folder, f"{folder}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two")])
    assert corpus_pipeline.run(spark, folder, f"{folder}/run").count() == odd_docs.count()
    assert called == ["one", "two", "two"]
