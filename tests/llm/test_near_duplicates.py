"""Groups of the Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from estatelens.llm.components import connected_labels
from estatelens.llm.jaccard import (PARITY_WORDS, _hub_pairs, _remaining_pairs, drop_near_duplicates,
                                     near_duplicate_groups, parity_sketch)
from frames_of_text import documents, prose


def _brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    change = random.Random(1)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "two words", 4: "Two\twords", 5: "two words more"}
    for family in range(6):
        words = prose(family, 60 + 40 * family).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(change.randint(0, 3)):
                copy[change.randrange(len(copy))] = prose(change.random(), 1)
            texts[len(texts)] = " ".join(copy)
    texts[len(texts)] = prose(99, 5000)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(
        documents(spark, texts)).collect()}
    assert found == _brute_force(texts)


def test_copies_just_under_the_threshold_stay_apart(spark):
    change = random.Random(2)
    common = prose(7, 100).split()
    texts: dict[int, str | None] = {}
    for _ in range(60):  # each copy has its own changes, so most pairs share 75 to 90 % of their shingles
        copy = list(common)
        for place in change.sample(range(2, 98), change.randint(1, 3)):
            copy[place] = prose(change.random(), 1)
        texts[len(texts)] = " ".join(copy)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(
        documents(spark, texts)).collect()}
    expected = _brute_force(texts)
    assert len({group for _, group in expected.values()}) > 1
    assert found == expected


def test_holders_of_many_common_shingles_are_paired_once(spark):
    # Documents 0 to 2 form the largest group; 3, 4 and 5 are alone. All hold the same eight shingles.
    placed = spark.createDataFrame([(shingle, doc, 100, shingle, max(doc - 2, 0)) for shingle in range(8) for doc in range(6)],
                                   "shingle long, doc_id long, n long, at int, label long")
    holders = spark.createDataFrame([(doc, [0] * PARITY_WORDS) for doc in range(6)], "doc_id long, parity array<long>")
    pairs = sorted((r["a"], r["b"]) for r in _remaining_pairs(placed, holders, 85).collect())
    assert pairs == [(a, b) for a in range(6) for b in range(a + 1, 6) if b > 2]


def test_groups_meet_the_holder_with_the_fewest_shingles_of_its_own(spark):
    # Document 0 has the only link, but 2 has the fewest shingles before the common one.
    placed = spark.createDataFrame([(9, 0, 100, 6, 0), (9, 1, 100, 6, 0), (9, 2, 100, 1, 2), (9, 3, 100, 7, 3)],
                                   "shingle long, doc_id long, n long, at int, label long")
    links = spark.createDataFrame([(0, 1)], "a long, b long")
    assert {(r["a"], r["b"]) for r in _hub_pairs(placed, links, 85).collect()} == {(0, 2), (0, 3), (2, 3)}


def test_parity_sketches_differ_no_more_than_their_sets():
    change = np.random.default_rng(3)
    for size in (0, 1, 50, 3000):
        a = np.unique(change.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.union1d(a[size // 10:], change.integers(0, 1 << 63, size // 20, dtype=np.uint64))
        bits = sum(int(x).bit_count() for x in (parity_sketch(a) ^ parity_sketch(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_one_document_of_each_group_stays(spark):
    text = prose(5, 50)
    docs = documents(spark, {7: text, 3: text.upper(), 9: None, 11: prose(6, 50)})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 9, 11]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101)], "a long, b long")
    labels = {r["doc_id"]: r["label"] for r in connected_labels(links).collect()}
    assert labels == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
