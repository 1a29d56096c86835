"""Connected components and relisting groups against a brute-force union-find."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from estatelens.operators.graph import connected_components


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for n, k in links:
        by_key[k].append(n)
    for members in by_key.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_chain_and_isolated_nodes(spark):
    nodes = ["e", "d", "c", "b", "a", "z"]
    links = [("e", 1), ("d", 1), ("d", 2), ("c", 2), ("c", 3), ("b", 3), ("b", 4), ("a", 4)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, key long"))
    result = {r.node: (r.component, r.component_size) for r in got.collect()}
    assert result == {"a": ("a", 5), "b": ("a", 5), "c": ("a", 5), "d": ("a", 5), "e": ("a", 5), "z": ("z", 1)}


def test_long_chain_converges(spark):
    """A chain of 40 nodes, keys linking neighbours in shuffled order, is one component."""
    import random

    order = list(range(40))
    random.Random(7).shuffle(order)
    nodes = [f"n{i:03d}" for i in order]
    links = [(nodes[i], i) for i in range(39)] + [(nodes[i + 1], i) for i in range(39)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, key long"))
    result = {(r.component, r.component_size) for r in got.collect()}
    assert result == {(min(nodes), 40)}


def _signature(row):
    if any(row[c] is None for c in ("location", "property_type", "bedrooms", "price")) or row["location"] == "N/A":
        return None
    location = re.sub(r"\s+", " ", row["location"].lower().strip())
    return (row["listing_type"], location, row["property_type"], row["bedrooms"], row["price"])


def test_near_duplicate_pages_found_without_pairs(spark):
    import datetime as dt
    import random

    from estatelens.operators.near_duplicates import near_duplicate_pages
    from estatelens.schemas import CRAWLED_PAGE_SCHEMA

    # Made-up listing descriptions: two reposts of one text with small edits, and unrelated texts.
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    base = [rng.choice(vocab) for _ in range(300)]
    edited = list(base)
    for i in rng.sample(range(300), 6):
        edited[i] = rng.choice(vocab)
    texts = {"/property/1/a": base, "/property/2/b": edited, "/property/3/c": base[:150] + base[150:]}
    for i in range(4, 10):
        texts[f"/property/{i}/x"] = [rng.choice(vocab) for _ in range(300)]
    rows = [(f"https://h.example{u}", 200,
             f"<html><body><div class=\"description\"><p>{' '.join(words)}</p></div></body></html>",
             dt.datetime(2026, 12, 31)) for u, words in texts.items()]
    pages = spark.createDataFrame(rows, CRAWLED_PAGE_SCHEMA)
    got = {r.url.split("example")[1]: r for r in near_duplicate_pages(pages).collect()}
    assert set(got) == {"/property/1/a", "/property/2/b", "/property/3/c"}
    assert {r.group_url for r in got.values()} == {"https://h.example/property/1/a"}
    assert all(r.group_size == 3 and r.similarity > 0.7 for r in got.values())


def test_near_duplicate_pages_reject_half_equal_texts_and_find_short_copies(spark):
    import datetime as dt

    from estatelens.operators.near_duplicates import minhash_signatures, near_duplicate_pages
    from estatelens.schemas import CRAWLED_PAGE_SCHEMA

    # Made-up descriptions.
    base = [f"w{i}" for i in range(60)]
    half = base[:35] + [f"v{i}" for i in range(25)]
    texts = {"a": base, "b": ["new", *base], "c": half, "d": ["nice", "flat"], "e": ["Nice", "flat"]}
    pages = spark.createDataFrame(
        [(f"https://h.example/property/{u}", 200, f"<div class=\"description\"><p>{' '.join(w)}</p></div>",
          dt.datetime(2026, 12, 31)) for u, w in texts.items()], CRAWLED_PAGE_SCHEMA)
    got = {r.url[-1]: r.group_url[-1] for r in near_duplicate_pages(pages).collect()}
    assert got == {"a": "a", "b": "a", "d": "d", "e": "d"}
    text = spark.createDataFrame([(" ".join(base),)], "description string")
    assert len(set(minhash_signatures(text).first()["sig"])) > 50


def test_near_duplicate_pages_linked_only_through_later_pages(spark):
    import datetime as dt

    from estatelens.operators.near_duplicates import near_duplicate_pages
    from estatelens.schemas import CRAWLED_PAGE_SCHEMA

    # Made-up reposts, each with three more words replaced: neighbours are alike, the first and last are not.
    def drifted(chain: int, step: int) -> str:
        return " ".join(f"c{chain}w{i}" if i >= 3 * step else f"c{chain}v{i}" for i in range(60))

    texts = {f"{chain:02}-{step:02}": drifted(chain, step) for chain in range(40) for step in range(12)}
    pages = spark.createDataFrame(
        [(f"https://h.example/property/{u}", 200, f"<div class=\"description\"><p>{t}</p></div>", dt.datetime(2026, 12, 31))
         for u, t in texts.items()], CRAWLED_PAGE_SCHEMA)
    got = {r.url[-5:]: r.group_url[-5:] for r in near_duplicate_pages(pages).collect()}
    assert got == {u: f"{u[:2]}-00" for u in texts}


def test_only_shingle_sets_of_pages_sharing_a_bucket_are_compared(spark, monkeypatch):
    import datetime as dt

    from estatelens.operators import near_duplicates
    from estatelens.schemas import CRAWLED_PAGE_SCHEMA

    # Made-up descriptions: one text posted twice among many unlike ones.
    texts = {f"{i:03}": " ".join(f"p{max(i, 1)}w{j}" for j in range(40)) for i in range(200)}
    pages = spark.createDataFrame(
        [(f"https://h.example/property/{u}", 200, f"<div class=\"description\"><p>{t}</p></div>", dt.datetime(2026, 12, 31))
         for u, t in texts.items()], CRAWLED_PAGE_SCHEMA)
    moved = []
    alike = near_duplicates._alike
    monkeypatch.setattr(near_duplicates, "_alike", lambda pairs, sets, least: (
        moved.append(sets.count()), alike(pairs, sets, least))[1])
    got = {r.url[-3:]: r.group_url[-3:] for r in near_duplicates.near_duplicate_pages(pages).collect()}
    assert got == {"000": "000", "001": "000"}
    assert moved == [2, 2]
