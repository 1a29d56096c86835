"""Cutting out repeated passages, against a plain reading of the rule."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelens.llm import repeats
from frames_of_text import documents, prose


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _expected(texts, size):
    words = {i: _words(t) for i, t in texts.items()}
    seen = Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    left = {}
    for doc_id, w in words.items():
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        left[doc_id] = [word for j, word in enumerate(w) if j not in gone]
    return {i: (len(words[i]), len(words[i]) - len(left[i]), left[i]) for i in texts}


def test_lengths_double_up_to_the_wanted_one():
    assert repeats.window_lengths(35) == [18, 35] and repeats.window_lengths(200) == [25, 50, 100, 200]
    assert repeats.window_lengths(5) == [5]


@pytest.mark.parametrize("size", [5, 35, 70])
def test_repeats_match_a_plain_reading(spark, size):
    passage, other = prose(1, 50), prose(2, 90)
    texts = {i: f"{prose(i, 30 + i)} {passage} {prose(i + 500, 20)}" for i in range(10, 20)}
    texts |= {20: f"{other}\n\n{other}", 21: "a " * 400, 22: None, 23: "", 24: " \t\n", 25: "one", 26: passage.upper(),
              27: prose(3, 60).replace(" ", " é "), 28: prose(3, 60).replace(" ", " é\r\n"),
              29: " ".join(passage.split()[:34]), 30: f" {other} tail ", 31: prose(5, 9000), 32: "x " + prose(5, 9000)}
    docs = documents(spark, texts).withColumn("cut", F.lit("own")).withColumn("starts", F.lit("own"))
    result = repeats.remove_repeats(docs, size)
    assert set(result.columns) == set(docs.columns)
    rows = {r["doc_id"]: r for r in result.collect()}
    assert {i: (r["cut"]["n_words"], r["cut"]["n_removed"], _words(r["text"])) for i, r in rows.items()} == \
        _expected(texts, size)
    assert rows[22]["text"] is None and rows[25]["text"] == "one" and rows[10]["starts"] == "own"


def test_tables_without_repeats(spark):
    docs = documents(spark, {1: prose(1, 100), 2: prose(2, 100)})
    assert [r["text"] for r in repeats.remove_repeats(docs).orderBy("doc_id").collect()] == [prose(1, 100), prose(2, 100)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    unnamed = documents(spark, {1: prose(1, 100)}).unionByName(documents(spark, {1: prose(1, 100)}).withColumn(
        "doc_id", F.lit(None).cast("long")))
    assert {r["doc_id"]: r["cut"]["n_removed"] for r in repeats.remove_repeats(unnamed).collect()} == {1: 0, None: 0}
