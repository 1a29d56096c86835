"""Sampling documents so that their tokens meet target shares by source, language and topic.

Iterative proportional fitting (raking) starts from the tokens that each
combination of source, language and topic holds, and scales them margin by
margin until every margin meets its target. A combination cannot give more
tokens than it has, so each round cuts back to that and lets the others make
up for it. The fitted share of a combination's tokens is the probability with
which each of its documents is drawn.

Topics are clusters of word use. Their centres are fitted on all documents,
relative to the mean of each language, so that a topic isn't just a language.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.hashing import word_hashes
from estatelens.llm.storage import stored
from estatelens.session import ship_library

MARGINS = ("source", "lang", "topic")
TOPICS = 8
_CELLS = 64
# Share of all tokens that the mixture keeps.
KEPT_SHARE = 0.5
# Targets follow the shares that the data hold, raised to this power: 1 keeps them, 0 makes all groups equal.
TEMPERING = 0.7


def _word_use(words: np.ndarray) -> np.ndarray:
    """Square roots of the shares of words per hash cell."""
    return np.sqrt(np.bincount((words >> np.uint64(58)).astype(np.int64), minlength=_CELLS) / max(1, len(words)))


@dataclass(frozen=True)
class TopicModel:
    """Mean word use per language, and the topics' centres around it."""

    means: Mapping[str | None, np.ndarray]
    centres: np.ndarray

    def topic(self, words: np.ndarray, lang: str | None) -> int:
        """The nearest centre's number."""
        use = _word_use(words) - self.means.get(lang, 0.0)
        return int(np.argmin(((self.centres - use) ** 2).sum(axis=1)))


def fit_topics(docs: DataFrame, topics: int = TOPICS) -> TopicModel:
    """Fit topics on the word use of all documents; an empty table gives a single topic."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("array<float>")
    def use(text: pd.Series) -> pd.Series:
        return pd.Series([_word_use(word_hashes((t or "").encode().lower())).astype(np.float32) for t in text], dtype=object)

    used = stored(docs.select("lang", use("text").alias("use")), "word-use")
    # One row per language.
    means = {r["lang"]: r["mean"].toArray() for r in used.groupBy("lang").agg(
        Summarizer.mean(array_to_vector("use")).alias("mean")).collect()}
    if not means:
        return TopicModel({}, np.zeros((1, _CELLS)))
    table = docs.sparkSession.createDataFrame([(lang, mean.tolist()) for lang, mean in means.items()],
                                              "of_lang string, mean array<double>")
    centred = used.join(F.broadcast(table), F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        array_to_vector(F.zip_with("use", "mean", lambda x, mean: x - mean)).alias("features"))
    model = KMeans(k=topics, seed=11, maxIter=15).fit(centred)
    return TopicModel(means, np.stack(model.clusterCenters()))


def tempered_shares(tokens: pd.Series, power: float = TEMPERING) -> pd.Series:
    """Target shares from token counts per group."""
    shares = tokens.astype(float) ** power
    return shares / shares.sum()


def rake(cells: pd.DataFrame, targets: Mapping[str, pd.Series], kept_share: float = KEPT_SHARE,
         rounds: int = 200, tolerance: float = 1e-6) -> pd.Series:
    """Probability of each row of ``cells`` (the margins' columns and ``tokens``) under ``targets``.

    ``targets`` maps a margin to the share of each of its groups. Groups
    without tokens get nothing, and the others share what is left.
    """
    available = cells["tokens"].to_numpy(dtype=float)
    budget = kept_share * available.sum()
    fitted = available * kept_share
    margins = []
    for name, shares in targets.items():
        codes, groups = pd.factorize(cells[name], use_na_sentinel=False)
        wanted = np.array([float(shares.get(g, 0.0)) if g == g and g is not None else float(shares[shares.index.isna()].sum())
                           for g in groups])
        margins.append((codes, budget * wanted / wanted.sum() if wanted.sum() else wanted))
    for _ in range(rounds):
        before = fitted.copy()
        for codes, wanted in margins:
            now = np.bincount(codes, weights=fitted, minlength=len(wanted))
            fitted = fitted * np.divide(wanted, now, out=np.ones_like(now), where=now > 0)[codes]
        fitted = np.minimum(fitted, available)
        if np.abs(fitted - before).max(initial=0.0) <= tolerance * max(budget, 1.0):
            break
    return pd.Series(np.divide(fitted, available, out=np.ones_like(available), where=available > 0), index=cells.index)


def _uniform(seed: int) -> Column:
    """A number from 0 up to 1 that depends on doc_id and ``seed`` alone, so that a repeated task draws alike."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))


def mix_documents(docs: DataFrame, topics: TopicModel, targets: Mapping[str, pd.Series] | None = None,
                  kept_share: float = KEPT_SHARE, seed: int = 3) -> DataFrame:
    """The drawn rows of ``docs`` (doc_id, text, lang, source, ...) with a struct column ``mix`` at the end.

    ``mix`` holds topic, tokens (words of the text) and probability; a column
    of that name in ``docs`` is replaced. Without ``targets``, the shares that
    the data hold are tempered. Null sources and languages are groups of
    their own. A document without words is drawn like its combination, and
    with certainty if that holds no words at all.
    """
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(topics)

    @F.pandas_udf("topic int, tokens long")
    def describe(text: pd.Series, lang: pd.Series) -> pd.DataFrame:
        rows = []
        for t, language in zip(text, lang):
            words = word_hashes((t or "").encode().lower())
            rows.append((shared.value.topic(words, language), len(words)))
        return pd.DataFrame(rows, columns=["topic", "tokens"])

    described = docs.drop("mix").withColumn("mix", describe.asNondeterministic()("text", "lang"))
    # One row per combination of source, language and topic that occurs.
    cells = described.groupBy("source", "lang", F.col("mix.topic").alias("topic")).agg(
        F.sum("mix.tokens").alias("tokens")).toPandas()
    if cells.empty:
        return described.withColumn("mix", F.col("mix").withField("probability", F.lit(1.0)))
    if targets is None:
        targets = {m: tempered_shares(cells.groupby(m, dropna=False)["tokens"].sum()) for m in MARGINS}
    cells["probability"] = rake(cells, targets, kept_share)
    table = docs.sparkSession.createDataFrame(
        [(None if s is None else str(s), None if g is None else str(g), int(t), float(p)) for s, g, t, p in
         cells[["source", "lang", "topic", "probability"]].astype(object).where(cells.notna(), None).itertuples(index=False)],
        "cell_source string, cell_lang string, cell_topic int, cell_probability double")
    joined = described.join(F.broadcast(table), described["source"].eqNullSafe(table["cell_source"])
                            & described["lang"].eqNullSafe(table["cell_lang"])
                            & (described["mix.topic"] == table["cell_topic"]))
    return joined.filter(_uniform(seed) < F.col("cell_probability")).withColumn(
        "mix", F.col("mix").withField("probability", F.col("cell_probability"))).drop(*table.columns)
