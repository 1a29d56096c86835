"""Target shares of drawn documents, and the vector search's recall against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from estatelens.llm import graph_index, mixing
from estatelens.llm.hashing import word_hashes
from frames_of_text import documents, prose


def test_raking_meets_the_targets():
    cells = pd.DataFrame([(s, g, 1000 * (i + 1)) for i, (s, g) in enumerate(
        (s, g) for s in ("a", "b", None) for g in ("x", "y"))], columns=["source", "lang", "tokens"])
    targets = {"source": pd.Series({"a": 0.3, "b": 0.3, None: 0.4}), "lang": pd.Series({"x": 0.5, "y": 0.5})}
    drawn = cells["tokens"] * mixing.rake(cells, targets, kept_share=0.3)
    assert abs(drawn.sum() / cells["tokens"].sum() - 0.3) < 1e-3
    assert np.allclose(drawn.groupby(cells["lang"]).sum() / drawn.sum(), 0.5, atol=1e-3)
    assert np.allclose(drawn.groupby(cells["source"], dropna=False).sum() / drawn.sum(), [0.3, 0.3, 0.4], atol=1e-3)


def test_a_group_never_gives_more_than_it_has():
    cells = pd.DataFrame({"source": ["big", "small"], "tokens": [1000, 10]})
    drawn = mixing.rake(cells, {"source": pd.Series({"big": 0.5, "small": 0.5})}, kept_share=0.5)
    assert drawn[1] == 1.0 and 0 < drawn[0] <= 1


def test_drawn_documents_keep_their_columns(spark):
    docs = documents(spark, {i: prose(i, 30) for i in range(300)} | {400: None, 401: ""})
    topics = mixing.fit_topics(docs, topics=3)
    drawn = mixing.mix_documents(docs, topics)
    ids = sorted(r["doc_id"] for r in drawn.collect())
    assert set(drawn.columns) == set(docs.columns) and 90 < len(ids) < 220
    assert ids == sorted(r["doc_id"] for r in mixing.mix_documents(docs.repartition(3), topics).collect())
    assert mixing.mix_documents(docs.limit(0), mixing.fit_topics(docs.limit(0))).count() == 0


def test_every_document_counts_for_the_topics(spark):
    texts = {i: prose(i, 12) for i in range(4500)}
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 4321, "rare").otherwise(F.col("lang")))
    means = mixing.fit_topics(docs, topics=2).means
    uses = {i: mixing._word_use(word_hashes(t.encode())) for i, t in texts.items()}
    assert set(means) == {None, "en", "rare"} and np.allclose(means["rare"], uses[4321], atol=1e-6)
    assert np.allclose(means[None], np.mean([uses[i] for i in range(0, 4500, 3) if i != 4321], axis=0), atol=1e-6)


def test_search_finds_the_nearest_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 24)) * random.uniform(0.5, 2, (1500, 1))
    vectors[900:1200] = vectors[900]  # one vector many times over
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)]
    odd = [(2000, None, ""), (2020, [0.0] * 24, ""), (2040, [None] + [1.0] * 23, ""), (2060, [float("inf")] + [1.0] * 23, "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = graph_index.nearest(graph_index.build_index(table), table.filter("vec_id % 20 = 0"), k=20).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 21)) and np.allclose(part["score"], scores[part["vec_id"]])
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(part["vec_id"]))
    assert found["query_id"].nunique() == 75 and hits >= 0.9 * 75 * 20


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    rows = graph_index.nearest(graph_index.build_index(table), table).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert graph_index.nearest(graph_index.build_index(table.limit(0)), table.limit(0)).count() == 0
