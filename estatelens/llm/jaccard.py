"""Documents whose word shingles nearly coincide, found by an exact Jaccard join.

A document's set holds its distinct 4-word shingles as 64-bit hashes. Two
documents link when their sets' Jaccard similarity reaches a threshold
``percent``. The join finds the groups that links connect, without comparing
all documents and without listing all pairs of a group:

1. Documents with equal sets become one *representative*.
2. Every set is ordered rare shingles first. Similar sets must then share a
   shingle within a short *prefix*, so only prefixes are shuffled. Any fixed
   order is correct; the counts behind it live in a table of fixed size.
3. Among the holders of a prefix shingle, ordered by set size, each is first
   compared with its predecessor. That merges most of a group of near copies
   with a number of comparisons in proportion to its size. Next, groups are
   compared with their shingle's best linked and most central holders.
4. What is left are shingles whose holders still lie in different groups.
   There, every pair of different groups is compared, so no link that could
   merge two groups is missed. Pairs inside one group are never formed, nor
   are pairs whose sets differ in too many bits of a short parity sketch, so
   many near copies that stay just under the threshold make few pairs.

Each candidate pair passes a length filter, a positional filter (what can
still be shared behind the common shingle) and a suffix filter (how far apart
the sets are at least, from small histograms of their hashes), and is then
verified once on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.components import connected_labels
from estatelens.llm.hashing import distinct, window_hashes, word_hashes
from estatelens.llm.storage import stored
from estatelens.session import ship_library

SHINGLE_WORDS = 4
PERCENT = 85
# Counters of the shingle frequency table; shingles share counters by hash.
FREQUENCY_SLOTS = 1 << 18
# Cells of the histogram that the suffix filter compares.
PROFILE_CELLS = 256
# 64-bit words of a set's parity sketch: bit i tells whether an odd number of its hashes fall into cell i.
PARITY_WORDS = 8
# Shingles before a common one that are looked at to see whether a pair was formed already.
RECENT = 4


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles, A-Z read as a-z; a null or blank text has none."""
    return distinct(window_hashes(word_hashes((text or "").encode().lower()), words))


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """PARITY_WORDS numbers; two sets' sketches differ in at most as many bits as the sets differ in hashes."""
    bits = 64 * PARITY_WORDS
    # The lowest byte of a hash already chose its profile cell.
    cells = ((hashes >> np.uint64(8)) % np.uint64(bits)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENCY_SLOTS.bit_length() + 1)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> list[str | None]:
    return batch.column("text").to_pylist()


def shingle_frequencies(docs: DataFrame, words: int = SHINGLE_WORDS) -> np.ndarray:
    """How many documents hold the shingles of each slot, over all documents; FREQUENCY_SLOTS numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_SLOTS, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch):
                np.add.at(counts, _slots(shingle_set(text, words)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())],
                                         names=["slot", "n"])

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = np.zeros(FREQUENCY_SLOTS, dtype=np.int64)
    counted = rows.toPandas()
    table[counted["slot"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    return table


def _prefixes(docs: DataFrame, frequencies: np.ndarray, words: int, percent: int) -> DataFrame:
    """(doc_id, n, fingerprint, profile, parity, prefix): a set's size, identity, two sketches and rarest shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, profiles, parities, prefixes = [], [], [], [], []
            for text in _texts(batch):
                found = shingle_set(text, words)
                n = len(found)
                sizes.append(n)
                prints.append(xxhash.xxh3_128_digest(found.tobytes()))
                cells = np.bincount((found & np.uint64(PROFILE_CELLS - 1)).astype(np.int64), minlength=PROFILE_CELLS)
                profiles.append(cells.astype(np.uint8).tobytes())
                parities.append(parity_sketch(found))
                rare_first = found[np.argsort(shared.value[_slots(found)], kind="stable")]
                prefixes.append(rare_first[:n - -(-percent * n // 100) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(profiles, pa.binary()), pa.array(parities, pa.list_(pa.int64())),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "n", "fingerprint", "profile", "parity", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n long, fingerprint binary, profile binary, parity array<long>, prefix array<long>")


def _can_link(percent: int):
    """Length and positional filters on a pair of holders (n, at) and (other_n, other_at) of one shingle."""
    smaller, larger = F.least("n", "other_n"), F.greatest("n", "other_n")
    behind = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    # ``at`` counts from 0, so ``behind`` includes the common shingle. When it is the first common one, the
    # shared part is at most ``behind``, and it must reach percent / (100 + percent) of both sizes together.
    return (100 * smaller >= percent * larger) & ((100 + percent) * behind >= percent * (F.col("n") + F.col("other_n")))


def _alike_parity(percent: int):
    """Whether the sketches leave it open that the sets of a pair reach the threshold."""
    apart = reduce(add, [F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i]))
                         for i in range(PARITY_WORDS)])
    total = F.col("n") + F.col("other_n")
    return (100 + percent) * (total - apart) >= 2 * percent * total


def _suffix_filter(percent: int):
    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, n: pd.Series, other_n: pd.Series) -> pd.Series:
        x = np.frombuffer(b"".join(a), dtype=np.uint8).reshape(len(a), PROFILE_CELLS)
        y = np.frombuffer(b"".join(b), dtype=np.uint8).reshape(len(b), PROFILE_CELLS)
        # Cells count modulo 256; read as signed, a wrapped difference is never larger than the true one.
        apart = np.abs((x - y).view(np.int8).astype(np.int64)).sum(axis=1)
        total = n.to_numpy() + other_n.to_numpy()
        return pd.Series((100 + percent) * (total - apart) >= 2 * percent * total)

    return near


def _verifier(percent: int):
    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            both = np.sort(np.concatenate([np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)]))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * common >= percent * (len(both) - common))
        return pd.Series(out, dtype=bool)

    return linked


def _verified(pairs: DataFrame, holders: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The (a, b) pairs that link; each pair is looked at once."""
    known = holders.select("doc_id", "n", "profile")
    near = stored(pairs.distinct().join(known.toDF("a", "n", "a_profile"), "a").join(
        known.toDF("b", "other_n", "b_profile"), "b").filter(
        _suffix_filter(percent)("a_profile", "b_profile", "n", "other_n")).select("a", "b"), "candidate-pairs")
    wanted = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    @F.pandas_udf("binary")
    def packed(text: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).tobytes() for t in text], dtype=object)

    sets = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select(
        "doc_id", packed("text").alias("held")), "shingle-sets")
    return stored(near.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b").filter(
        _verifier(percent)("a_set", "b_set")).select("a", "b"), "links")


def _split_holders(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Postings with their group, of the shingles whose holders lie in more than one group."""
    placed = postings.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    mixed = placed.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter(
        F.col("low") != F.col("high")).select("shingle")
    return stored(placed.join(mixed, "shingle", "left_semi"), "open-postings")


def _hub_pairs(placed: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Per shingle, each group's best linked and most central holder with the shingle's own best ones.

    Rarer shingles come first in a set, so a holder with few shingles before a
    common one has few that others lack, and is likely to link with most of them.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("degree"))
    linked = F.struct((-F.coalesce("degree", F.lit(0))).alias("order"), "doc_id", "n", "at")
    central = F.struct(F.col("at").cast("long").alias("order"), "doc_id", "n", "at")
    heads = placed.join(degrees, "doc_id", "left").groupBy("shingle", "label").agg(
        F.min(linked).alias("linked"), F.min(central).alias("central"))
    hubs = heads.groupBy("shingle").agg(F.min("linked").alias("linked_hub"), F.min("central").alias("central_hub"))
    pairs = heads.join(hubs, "shingle").select(F.explode(F.array(
        F.struct(F.col("linked").alias("head"), F.col("linked_hub").alias("hub")),
        F.struct(F.col("central").alias("head"), F.col("central_hub").alias("hub")))).alias("pair")).select(
        F.col("pair.head.doc_id").alias("doc_id"), F.col("pair.head.n").alias("n"), F.col("pair.head.at").alias("at"),
        F.col("pair.hub.doc_id").alias("other"), F.col("pair.hub.n").alias("other_n"),
        F.col("pair.hub.at").alias("other_at"))
    return pairs.filter((F.col("doc_id") != F.col("other")) & _can_link(percent)).select(*_ordered())


def _ordered():
    return F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")


def _remaining_pairs(placed: DataFrame, holders: DataFrame, percent: int) -> DataFrame:
    """All pairs of holders from different groups; the largest group of a shingle is never paired with itself.

    Holders that share several shingles are paired at the first of them, and
    at a later one only if none of the ``RECENT`` shingles before it is shared.
    """
    recent = Window.partitionBy("doc_id").orderBy("at").rowsBetween(-RECENT, -1)
    placed = placed.join(holders.select("doc_id", "parity"), "doc_id").withColumn(
        "recent", F.collect_list("shingle").over(recent))
    sizes = placed.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("shingle").agg(F.max_by("label", F.struct("size", "label")).alias("main"))
    sides = placed.join(main, "shingle")
    few = sides.filter(F.col("label") != F.col("main"))
    other = placed.select("shingle", F.col("doc_id").alias("other"), F.col("n").alias("other_n"),
                          F.col("at").alias("other_at"), F.col("label").alias("other_label"),
                          F.col("parity").alias("other_parity"), F.col("recent").alias("other_recent"))
    # Of two holders outside the largest group, the one with the smaller label is paired with the other.
    once = (F.col("label") < F.col("other_label")) | (F.col("other_label") == F.col("main"))
    return few.join(other, "shingle").filter(
        (F.col("label") != F.col("other_label")) & once & _can_link(percent) & _alike_parity(percent)
        & ~F.arrays_overlap("recent", "other_recent")).select(*_ordered())


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``docs`` needs ``doc_id`` (unique integers) and ``text``; other columns
    are ignored. component_id is the smallest doc_id that links reach, the
    document's own included. A text with fewer than ``words`` words is one
    shingle; a null or blank text has none and links with nothing. An empty
    table gives an empty result.
    """
    ship_library(docs.sparkSession)
    described = stored(_prefixes(docs, shingle_frequencies(docs, words), words, percent), "prefixes")
    filled = described.filter(F.col("n") > 0)
    copies = filled.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = stored(described.select("doc_id", "n", "fingerprint").join(copies, "fingerprint", "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("first_id")),
        "copies")
    holders = filled.join(members.filter(F.col("doc_id") == F.col("first_id")).select("doc_id"), "doc_id", "left_semi")

    by_size = Window.partitionBy("shingle").orderBy("n", "doc_id")
    near = F.struct("doc_id", "n", "at")
    postings = stored(holders.select("doc_id", "n", F.posexplode("prefix").alias("at", "shingle")).select(
        "shingle", "doc_id", "n", "at", F.lag(near).over(by_size).alias("before"),
        F.lead("doc_id").over(by_size).alias("after")).filter(
        F.col("before").isNotNull() | F.col("after").isNotNull()).drop("after"), "postings")

    neighbours = postings.filter(F.col("before").isNotNull()).select(
        "doc_id", "n", "at", F.col("before.doc_id").alias("other"), F.col("before.n").alias("other_n"),
        F.col("before.at").alias("other_at")).filter(_can_link(percent)).select(*_ordered())
    links = _verified(neighbours, holders, docs, words, percent)
    postings = postings.drop("before")

    placed = _split_holders(postings, connected_labels(links))
    links = links.unionByName(_verified(_hub_pairs(placed, links, percent), holders, docs, words, percent))
    placed = _split_holders(placed.drop("label"), connected_labels(links))
    links = links.unionByName(_verified(_remaining_pairs(placed, holders, percent), holders, docs, words, percent))

    labels = connected_labels(links).withColumnRenamed("doc_id", "first_id")
    return members.join(labels, "first_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("label", "first_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents whose doc_id is the smallest of their group, all columns kept."""
    first = near_duplicate_groups(docs, words, percent).filter(F.col("doc_id") == F.col("component_id"))
    return docs.join(first.select("doc_id"), "doc_id", "left_semi")
