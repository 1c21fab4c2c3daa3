"""The corpus pipeline over the smallest table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf0001, scratch_dir):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before, columns = {r[0] for r in docs.select("doc_id").collect()}, docs.columns
        stage(spark, docs, sf0001).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        after = {r[0] for r in docs.select("doc_id").collect()}
        assert after and after <= before
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert after == before
    sequences = docs.select("length", F.size("ids").alias("n"), F.element_at("ids", -1).alias("last")).collect()
    assert all(r.n == r.length for r in sequences) and any(r.last == 0 for r in sequences)
    assert corpus_pipeline.run(spark, sf0001).count() == docs.count()


def test_document_given_twice_is_packed_once(spark, scratch_dir):
    text = (
        "The committee met again on Monday, and it agreed on a new plan for the old harbour; work will start in "
        "spring, when the ice has gone, and nobody who was there expects it to end before the autumn of next year."
    )
    other = "A quiet village in the hills has a baker, two schools, one bridge, and a market that opens every Friday at dawn."
    rows = [(1, text, len(text)), (1, text, len(text)), (2, other, len(other))]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    assert len(text) > 200
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()) == [1, 2]
