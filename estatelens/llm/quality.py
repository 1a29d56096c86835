"""Text quality: repetition and length rules, then a calibrated classifier over hashed n-grams.

The classifier is a logistic regression on hashed word and character
n-grams, trained on labelled documents. Its scores become probabilities by a
second, one-dimensional regression on labelled documents it has not seen.
Both are small enough to send to every task, where documents are scored in
Arrow batches against a fixed threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.hashing import scramble, window_hashes, word_hashes
from estatelens.session import ship_library

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
# Labelled documents that training reads at most; chosen by a hash of their ids.
TRAINING_ROWS = 4000
# Each kind of n-gram (one word, two words, four bytes) has its own share of weights.
CELLS_PER_KIND = 1 << 14
KINDS = 3
# Documents with at least this probability of being good are kept.
KEEP_PROBABILITY = 0.5


def repeated_words(words: np.ndarray, size: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more in the text."""
    if len(words) <= size:
        return 0
    windows = window_hashes(words, size)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(steps[:-1])))


def rule_counts(text: str, data: bytes, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one text."""
    blank = len(data) - len(data.translate(None, b"\t\n\v\f\r "))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - blank, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def ngram_cells(data: bytes, words: np.ndarray) -> list[np.ndarray]:
    """Cells of the text's n-grams, one array per kind."""
    shift = np.uint64(64 - CELLS_PER_KIND.bit_length() + 1)
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    grams = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)
    pairs = scramble(words[:-1] * np.uint64(3) + words[1:])
    return [(words >> shift).astype(np.int64), (pairs >> shift).astype(np.int64),
            (grams * np.uint32(0x9E3779B1) >> np.uint32(33 - CELLS_PER_KIND.bit_length())).astype(np.int64)]


def _features(data: bytes) -> SparseVector:
    """Shares of each kind's n-grams per cell, as the training input."""
    total = np.zeros(KINDS * CELLS_PER_KIND)
    for kind, cells in enumerate(ngram_cells(data, word_hashes(data))):
        if len(cells):
            total[kind * CELLS_PER_KIND:(kind + 1) * CELLS_PER_KIND] = np.bincount(
                cells, minlength=CELLS_PER_KIND) / len(cells)
    used = np.flatnonzero(total)
    return Vectors.sparse(len(total), used, total[used])


@dataclass(frozen=True)
class QualityModel:
    """N-gram weights, the score's offset, and the slope and offset that turn scores into log-odds."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def probability(self, data: bytes, words: np.ndarray) -> float:
        """Probability that a text is good."""
        score = self.offset + sum(
            float(self.weights[kind][cells].mean()) for kind, cells in enumerate(ngram_cells(data, words))
            if len(cells))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.slope * score + self.shift))))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit on at most ``max_rows`` labelled documents (doc_id, quality 0 or 1); a fifth calibrates.

    Returns None when the labels do not hold both classes.
    """
    ship_library(docs.sparkSession)
    chosen = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias(
        "label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    vector = F.udf(lambda text: _features(text.encode()), VectorUDT())
    rows = docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "label", vector("text").alias("features"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias(
            "held_out")).persist()
    try:
        seen = {(r["held_out"], r["label"]) for r in rows.select("held_out", "label").distinct().collect()}
        if len({label for held_out, label in seen if not held_out}) < 2:
            return None
        fitted = LogisticRegression(maxIter=25, regParam=0.002).fit(rows.filter(~F.col("held_out")))
        slope, shift = 1.0, 0.0
        if len({label for held_out, label in seen if held_out}) == 2:
            margin = F.udf(lambda raw: Vectors.dense([float(raw[1])]), VectorUDT())
            scored = fitted.transform(rows.filter("held_out")).select("label", margin("rawPrediction").alias(
                "features"))
            fit = LogisticRegression(maxIter=25, regParam=0.001).fit(scored)
            slope, shift = float(fit.coefficients[0]), float(fit.intercept)
    finally:
        rows.unpersist()
    weights = fitted.coefficients.toArray().astype(np.float32).reshape(KINDS, CELLS_PER_KIND)
    return QualityModel(weights, float(fitted.intercept), slope, shift)


def judge_text(text: str | None, model: QualityModel | None,
               keep_probability: float) -> tuple[tuple[int, ...], bool, float | None, bool]:
    """A text's rule counts, whether it fails the rules, its probability of being good, and the verdict."""
    text = text or ""
    data = text.encode()
    words = word_hashes(data)
    counts = rule_counts(text, data, words)
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEAT_PERCENT * counts[0]
    good = model.probability(data, words) if model else None
    return counts, failed, good, not failed and (good is None or good >= keep_probability)


def judge_quality(docs: DataFrame, model: QualityModel | None, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): rule counts, probability and verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, probability, kept. A null text counts as an
    empty one, which fails the length rule. Without a model, all documents
    that pass the rules are kept and ``probability`` is null.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        for batch in batches:
            if not batch.num_rows:
                continue
            counts, failed, probabilities, kept = zip(*(
                judge_text(text, shared.value, keep_probability) for text in batch.column("text").to_pylist()))
            columns = np.array(counts, dtype=np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(failed, pa.bool_()),
                 pa.array(probabilities, pa.float64()), pa.array(kept, pa.bool_())],
                names=["doc_id", *names, "base_failed", "probability", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, probability double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel | None, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The rows of ``docs`` whose text is kept, judged where they lie; all columns stay."""
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(text: pd.Series) -> pd.Series:
        return pd.Series([judge_text(t, shared.value, keep_probability)[-1] for t in text], dtype=bool)

    return docs.filter(good("text"))
