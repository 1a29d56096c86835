"""Ranked search for passages of text, reading the documents themselves instead of an index.

The terms of a block of search items form one Aho-Corasick automaton. Each
term is guarded by a space on both sides and texts are read with one space in
place of every separator, so only whole terms match. A scan of the documents
thus counts how often each term occurs in each text. The first scan gives the
corpus statistics, the second scores every document for every item of the
block and keeps each task's best ones.

A term weighs more the fewer documents hold it, and counts less each time it
is repeated and the longer the document is. All scores are whole numbers, so
equal documents get equal scores wherever they are read.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import stored
from estatelens.session import ship_library

# Characters of search items put into one automaton. More items mean more scans, not larger tasks.
BLOCK_CHARS = 2_000_000
_TOTALS = -1  # stands in place of a term for the corpus totals
# Separators become spaces and A-Z small letters; bytes of other scripts belong to terms.
_PLAIN = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))


def plain_terms(text: str | None) -> bytes:
    """The text's terms between spaces, as UTF-8."""
    return b" " + (text or "").encode().translate(_PLAIN) + b" "


class TermScanner:
    """Counts the terms of a block of items in texts, and scores documents for the items."""

    def __init__(self, item_texts: list[str]) -> None:
        import ahocorasick

        counts = [Counter(plain_terms(t).split()) for t in item_texts]
        self.terms = sorted(set().union(*counts))
        place = {term: i for i, term in enumerate(self.terms)}
        self._automaton = ahocorasick.Automaton()
        for term, i in place.items():
            # One character per byte: the automaton reads strings.
            self._automaton.add_word(f" {term.decode('latin-1')} ", i)
        self._automaton.make_automaton()
        # The items of each term follow each other; term i's lie from _starts[i] to _starts[i + 1].
        uses = sorted((place[term], item, n) for item, found in enumerate(counts) for term, n in found.items())
        table = np.array(uses, dtype=np.int64).reshape(-1, 3)
        self._items, self._uses = table[:, 1], table[:, 2]
        self._starts = np.searchsorted(table[:, 0], np.arange(len(self.terms) + 1))

    def count(self, text: str | None) -> tuple[int, dict[int, int]]:
        """The number of terms in the text, and how often each of the items' terms occurs."""
        plain = plain_terms(text)
        found = Counter(map(itemgetter(1), self._automaton.iter(plain.decode("latin-1")))) if self.terms else {}
        return len(plain.split()), found

    def scores(self, found: dict[int, int], length: int, weights: np.ndarray) -> np.ndarray:
        """One score per item, of a text with these terms and this ``length`` measure."""
        terms = np.fromiter(found, np.int64, len(found))
        times = np.fromiter(found.values(), np.int64, len(found))
        gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))
        starts, sizes = self._starts[terms], self._starts[terms + 1] - self._starts[terms]
        uses = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        total = np.zeros(int(self._items.max()) + 1, dtype=np.int64)
        np.add.at(total, self._items[uses], self._uses[uses] * np.repeat(gains, sizes))
        return total


def _corpus_counts(docs: DataFrame, texts: list[str]) -> dict[int, tuple[int, int]]:
    """Per term, the number of documents that hold it; under _TOTALS, the filled documents and all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TermScanner(texts)
        holders: Counter[int] = Counter()
        filled = terms = 0
        for batch in batches:
            for text in batch.column("text"):
                n, found = scanner.count(text.as_py())
                holders.update(found.keys())
                filled += n > 0
                terms += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([_TOTALS, *holders], pa.int64()), pa.array([filled, *holders.values()], pa.int64()),
             pa.array([terms] + [0] * len(holders), pa.int64())], names=["term", "docs", "terms"])

    rows = docs.select("text").mapInArrow(count, "term long, docs long, terms long").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("terms").alias("terms"))
    return {r["term"]: (r["docs"], r["terms"]) for r in rows.collect()}


def _best_of_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """(item, doc_id, score): each task's k best documents for each item, numbered by its place in ``items``."""
    texts = [r["text"] for r in items]
    counts = _corpus_counts(docs, texts)
    filled, all_terms = counts.get(_TOTALS, (0, 0))
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(i, (0, 0))[0] + 1)))
                        for i in range(len(TermScanner(texts).terms))], dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TermScanner(texts)
        best: list[list[tuple[int, int]]] = [[] for _ in texts]
        bar = np.ones(len(texts), dtype=np.int64)  # the least score that can still enter an item's list
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n, found = scanner.count(text.as_py())
                if not found:
                    continue
                scores = scanner.scores(found, 25 + 75 * n * filled // all_terms, weights)
                for item in np.flatnonzero(scores >= bar[:len(scores)]).tolist():
                    entry, held = (int(scores[item]), -doc_id), best[item]
                    if len(held) < k:
                        heapq.heappush(held, entry)
                    else:
                        heapq.heappushpop(held, entry)
                    if len(held) == k:
                        bar[item] = max(held[0][0], 1)
        rows = [(item, -negated, score) for item, held in enumerate(best) for score, negated in held]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)] if rows else
                                         [pa.array([], pa.int64())] * 3, names=["item", "doc_id", "score"])

    return docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(
        search, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for each search item, best first.

    ``docs`` needs ``doc_id`` (integers) and ``text``, ``items`` needs
    ``item_id`` and ``text``; other columns are ignored. Terms are runs of
    letters and digits, A-Z read as a-z; a null text has none. Texts of one
    item_id are searched together, equal ones once. Only documents with a
    score above 0 are returned, equal scores by doc_id. A document without
    doc_id counts for the statistics and is never returned. Either table may
    be empty; the result then is, too.
    """
    ship_library(docs.sparkSession)
    named = items.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    named = stored(named, "search-items")
    blocks = 1 + (named.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    found = None
    for block in range(blocks):
        chosen = named.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if not chosen:
            continue
        ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(chosen)],
                                                f"item long, item_id {named.schema['item_id'].dataType.simpleString()}")
        best = _best_of_block(docs, chosen, k).join(F.broadcast(ids), "item").drop("item")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return named.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
