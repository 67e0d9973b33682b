"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from jobmarket.llm import queries


def test_stages_keep_columns_and_narrow_the_corpus(spark, odd):
    docs = queries.read(spark, odd, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, odd)
        expected = docs.columns + ["epochs"] if name == "mixing" else docs.columns
        assert after.columns == expected
        sizes.append(after.count())
    assert all(0 < n <= sizes[0] for n in sizes)


def test_run_applies_all_stages(spark, odd):
    mixed = corpus_pipeline.run(spark, odd)
    assert mixed.count() == mixed.select("text").distinct().count()
    assert mixed.where("epochs < 1 or text is null").count() == 0
