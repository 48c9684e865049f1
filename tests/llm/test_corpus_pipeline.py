"""The corpus pipeline over the small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from cellarlab.llm.tables import read


def test_every_stage_works_on_what_the_one_before_kept(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read(spark, folder, "documents")
    good = {r[0] for r in read(spark, folder, "labels").where("quality = 1").select("doc_id").collect()}
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left
        left = docs.count()
    assert docs.where("n_chars != length(text)").count() == 0
    kept = {r[0] for r in docs.select("doc_id").collect()}
    assert len(kept & good) > 0.7 * len(good)
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == left and tokens.where("not exact or n_tokens < 1").count() == 0
