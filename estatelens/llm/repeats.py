"""Long passages that occur more than once, found by windows of doubling length and cut out.

A window of words can only occur twice if every shorter window inside it
does. The search therefore starts with short windows, counts them over all
documents, and extends those that repeat, and no others, to twice their
length, until no candidates survive or the wanted length is reached.

Not even all short windows need counting: the one with the smallest hash
inside each window of the wanted length, its *anchor*, lies at the same place
in every copy. Texts have about ``2 / (size - length + 2)`` anchors a word.
At the wanted length each window is its own anchor, so the result is exact,
but for 64-bit hashes that coincide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.hashing import window_hashes, word_bounds, word_hashes
from estatelens.llm.storage import condensed
from estatelens.session import ship_library

REPEAT_WORDS = 35
# Windows below this length repeat by chance too often to rule anything out.
SHORTEST_WINDOW = 16
# Groups into which the places of one window are dealt, so that a very common window spans many tasks.
_DEALT = 64
_WORDS_PER_BATCH = 500_000


def window_lengths(size: int) -> list[int]:
    """The lengths to search, each at most twice the one before, ending with ``size``."""
    lengths = [size]
    while (lengths[0] + 1) // 2 >= SHORTEST_WINDOW:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _anchors(hashes: np.ndarray, length: int, size: int) -> np.ndarray:
    """For every window of ``size`` words, the start of the smallest-hash window of ``length`` words inside."""
    inside = size - length + 1
    return sliding_window_view(hashes, inside).argmin(axis=1) + np.arange(len(hashes) - inside + 1)


def candidate_windows(text: str | None, length: int, size: int, shorter: int | None = None,
                      repeated: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes) of the windows of ``length`` words to count.

    Given the starts of the ``repeated`` anchors of a ``shorter`` length,
    only windows of ``size`` words around these are looked at.
    """
    words = word_hashes((text or "").encode())
    if len(words) < size:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    hashes = window_hashes(words, length)
    starts = _anchors(hashes, length, size)
    if repeated is not None:
        starts = starts[np.isin(_anchors(window_hashes(words, shorter), shorter, size), repeated)]
    starts = np.unique(starts)
    return starts, hashes[starts]


def _windows(docs: DataFrame, length: int, size: int, shorter: int | None) -> DataFrame:
    """(doc_id, start, hash) of all documents' windows to count; ``starts`` in ``docs`` holds the repeated anchors."""
    def batch_of(ids: list, found: list) -> pa.RecordBatch:
        sizes = [len(starts) for starts, _ in found]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(ids, dtype=np.int64), sizes)),
             pa.array(np.concatenate([s for s, _ in found]).astype(np.int32)),
             pa.array(np.concatenate([h for _, h in found]).view(np.int64))], names=["doc_id", "start", "hash"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, held = [], [], 0
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                known = batch.column("starts")[i].values.to_numpy() if shorter else None
                ids.append(doc_id)
                found.append(candidate_windows(batch.column("text")[i].as_py(), length, size, shorter, known))
                held += len(found[-1][0])
                if held > _WORDS_PER_BATCH:
                    yield batch_of(ids, found)
                    ids, found, held = [], [], 0
            if ids:
                yield batch_of(ids, found)

    return docs.filter(F.col("doc_id").isNotNull()).mapInArrow(cut, "doc_id long, start int, hash long")


def _repeated(windows: DataFrame) -> DataFrame:
    """(doc_id, starts) of the windows whose hash occurs at least twice.

    Each hash is joined back only to the groups of places that hold it, so
    neither the count nor the join gathers all places of a window.
    """
    dealt = windows.withColumn("group", F.pmod(F.hash("doc_id", "start"), F.lit(_DEALT)))
    common = dealt.groupBy("hash").agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, group)")).alias("groups")).filter("n > 1")
    held = F.filter(F.sequence(F.lit(0), F.lit(_DEALT - 1)), lambda g: F.getbit("groups", g) == 1)
    return dealt.join(common.select("hash", F.explode(held).alias("group")), ["hash", "group"], "left_semi").groupBy(
        "doc_id").agg(F.collect_list("start").alias("starts"))


def repeated_windows(docs: DataFrame, size: int = REPEAT_WORDS) -> DataFrame:
    """(doc_id, starts): where each document's windows of ``size`` words start that occur anywhere else too."""
    ship_library(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    found, shorter = None, None
    for length in window_lengths(size):
        chosen = texts if found is None else texts.join(found, "doc_id")
        found, shorter = condensed(_windows(chosen, length, size, shorter), f"windows-of-{length}", _repeated), length
        if found.isEmpty():
            break
    return found


def _cut_out(text: str, starts: np.ndarray, size: int) -> tuple[int, int, str]:
    """(words, removed words, text without them); white space before kept words stays."""
    data = text.encode()
    begins, _ = word_bounds(data)
    change = np.zeros(len(begins) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
    places = np.append(begins, len(data))[edges].tolist()
    kept = [data[a:b] for a, b in zip([0] + places[1::2], places[::2] + [len(data)])]
    return len(begins), int(gone.sum()), b"".join(kept).decode()


def remove_repeats(docs: DataFrame, size: int = REPEAT_WORDS) -> DataFrame:
    """``docs`` without the words of repeated passages, and a column ``cut`` with (n_words, n_removed).

    Every word goes that lies in a window of ``size`` words whose sequence
    starts anywhere else, in the same document or another. Words are runs
    between ASCII white space, compared unchanged. ``docs`` needs ``doc_id``
    (unique integers) and ``text``; other columns stay, and one named ``cut``
    is replaced. A null text stays null and has no words. A document without
    doc_id is left as it is. An empty table gives an empty result.
    """
    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
        none = np.empty(0, dtype=np.int64)
        return pd.DataFrame([(0, 0, None) if t is None else _cut_out(t, none if s is None else np.asarray(s), size)
                             for t, s in zip(text, starts)], columns=["n_words", "n_removed", "text"])

    found = repeated_windows(docs, size).withColumnRenamed("starts", "cut")
    joined = docs.drop("cut").join(found, "doc_id", "left").withColumn("cut", cut("text", "cut"))
    return joined.withColumn("text", F.col("cut.text")).withColumn("cut", F.col("cut").dropFields("text"))
