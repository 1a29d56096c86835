"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline
from frames_of_text import documents, prose


def test_copies_with_one_replaced_passage_leave_the_corpus(spark):
    words = prose(21, 200).split()
    # A replaced passage of 15 words leaves 177 of 215 shingles in common, 82 %; one of 26 words 166 of 226, 73 %.
    near = words[:90] + prose(22, 15).split() + words[105:]
    far = words[:90] + prose(23, 26).split() + words[116:]
    docs = documents(spark, {1: " ".join(words), 2: " ".join(near), 3: " ".join(far)})
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
