"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from estatelens.llm import lexical_search
from frames_of_text import documents, prose


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]


def _expected(texts, items, k):
    docs = {i: _terms(t) for i, t in texts.items()}
    filled, total = sum(map(bool, docs.values())), sum(map(len, docs.values()))
    holders = Counter(term for terms in docs.values() for term in set(terms))
    ranked = []
    for item_id, text in items.items():
        scores = []
        for doc_id, terms in docs.items():
            score = 0
            for term in _terms(text):
                if tf := terms.count(term):
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1)))
                    length = 25 + 75 * len(terms) * filled // total
                    score += weight * (10 ** 9 * tf // (1000 * tf + 8 * length))
            if score > 0:
                scores.append((-score, doc_id))
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


def test_ranking_matches_a_plain_reading(spark):
    texts = {i: prose(i % 35, 5 + i % 30) for i in range(80)}  # many equal texts, so many ties
    texts |= {90: None, 91: "", 92: " .,;", 93: "Été ÉTÉ été-éTé x1 X1", 94: f"{prose(2, 9000)} x1", 95: "a a a a"}
    items = {1: texts[3] + " " + texts[40], 2: "x1 x1 été", 3: "", 4: None, 5: "nowhere-to-be-found", 6: "A a", 7: prose(2, 20)}
    passages = spark.createDataFrame([(i, t, "own") for i, t in items.items()] + [(1, items[1], "own")],
                                     "item_id long, text string, score string")
    docs = documents(spark, texts).repartition(5)
    expected = _expected(texts, items, 4)
    for block_chars in (lexical_search.BLOCK_CHARS, 100):
        found = lexical_search.search_documents(docs, passages, k=4, block_chars=block_chars)
        assert sorted(map(tuple, found.collect())) == expected


def test_empty_tables_and_unnamed_documents(spark):
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    docs = documents(spark, {1: "one", 2: "two three"})
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") == 2, 2))
    found = lexical_search.search_documents(unnamed, items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [("a", 1, 2)]
