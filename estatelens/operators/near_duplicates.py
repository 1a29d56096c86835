"""Detail pages whose descriptions are nearly the same text.

Agents repost one property under several links with small edits. Each
description becomes a set of word 3-shingles; a MinHash signature of
``bands x rows`` values estimates Jaccard similarity, computed with native
array expressions (``transform``, ``xxhash64``, ``array_min``). Pages that
agree on every value of some band share that band's bucket. Each is compared
with its bucket's first page on the full shingle sets, one comparison per page
rather than one per pair, and groups are the connected components of the
comparisons that succeed. That joins most of them. Where a bucket's pages still
lie in different groups, all its pairs across groups are compared too, so that no
link between two groups is missed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.html import description_text
from estatelens.operators.crawl import pages_likely_among
from estatelens.operators.graph import connected_components
from estatelens.session import ship_library, spread_for_python

SHINGLE_WORDS = 3
BANDS = 16
ROWS_PER_BAND = 4
# Smallest Jaccard similarity of two descriptions that link their pages.
MIN_SIMILARITY = 0.8


def _descriptions(html: pd.Series) -> pd.Series:
    return pd.Series([description_text(h) for h in html], dtype=object)


description_udf = F.pandas_udf(_descriptions, T.StringType()).asNondeterministic()


def page_descriptions(pages: DataFrame) -> DataFrame:
    """(url, description) of detail pages fetched well that have a description block."""
    ship_library(pages.sparkSession)
    detail = pages.filter(F.col("url").contains("/property/") & F.col("status_code").isNotNull()
                          & (F.col("status_code") < 400) & F.col("html").isNotNull())
    return spread_for_python(detail).select("url", description_udf(F.col("html")).alias("description")).filter(
        F.col("description").isNotNull())


def _seeded(seed: int):
    """A hash function of its own for each place of a signature."""
    return lambda shingle: F.xxhash64(shingle, F.lit(seed))


def minhash_signatures(docs: DataFrame, text_col: str = "description", bands: int = BANDS,
                       rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Add ``shingles``, the set of hashed word shingles, and ``sig``, its bands x rows MinHash values.

    A text shorter than a shingle is one shingle; texts without a word are dropped.
    """
    words = F.filter(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    with_words = docs.withColumn("_w", words).filter(F.size("_w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_w") - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(F.col("_w"), i, SHINGLE_WORDS), " ")))
    hashed = with_words.withColumn("shingles", F.array_distinct(shingles))
    sig = F.array(*[F.array_min(F.transform("shingles", _seeded(seed))) for seed in range(bands * rows_per_band)])
    return hashed.withColumn("sig", sig).drop("_w")


def _jaccard(a: str, b: str):
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _alike(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """(node, key) links of the (url, head) pairs whose shingle sets are alike enough."""
    alike = pairs.distinct().join(sets, "url").join(sets.toDF("head", "head_shingles"), "head").filter(
        _jaccard("shingles", "head_shingles") >= min_similarity)
    return alike.select(F.explode(F.array("url", "head")).alias("node"), F.col("head").alias("key")).checkpoint()


def _shared_buckets(buckets: DataFrame) -> DataFrame:
    """(url, band, bucket, head) of the buckets that hold several pages; ``head`` is the bucket's first page."""
    firsts = buckets.groupBy("band", "bucket").agg(F.min("url").alias("head"), F.count(F.lit(1)).alias("pages")).filter(
        F.col("pages") > 1).drop("pages")
    return buckets.join(firsts, ["band", "bucket"]).select("url", "band", "bucket", "head")


def _pairs_across_groups(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(url, head) pairs of pages that share a bucket but no group; a bucket's largest group is never paired with itself."""
    placed = buckets.join(groups.select(F.col("node").alias("url"), F.col("component").alias("label")), "url")
    mixed = placed.groupBy("band", "bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter(
        F.col("low") != F.col("high")).select("band", "bucket")
    left = placed.join(mixed, ["band", "bucket"], "left_semi").checkpoint()
    main = left.groupBy("band", "bucket", "label").agg(F.count(F.lit(1)).alias("size")).groupBy("band", "bucket").agg(
        F.max_by("label", F.struct("size", "label")).alias("main"))
    few = left.join(main, ["band", "bucket"]).filter(F.col("label") != F.col("main"))
    other = left.select("band", "bucket", F.col("url").alias("other"), F.col("label").alias("other_label"))
    return few.join(other, ["band", "bucket"]).filter(F.col("label") != F.col("other_label")).select(
        F.greatest("url", "other").alias("url"), F.least("url", "other").alias("head"))


def near_duplicate_pages(pages: DataFrame, bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND,
                         min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(url, group_url, group_size, similarity) for pages in groups of two or more.

    Pages of a bucket link when their shingle sets are at least
    ``min_similarity`` alike; ``similarity`` compares a page with its
    group's first page, which it may have reached through others.
    """
    signed = minhash_signatures(page_descriptions(pages), bands=bands, rows_per_band=rows_per_band).select(
        "url", "shingles", F.array(*[
            F.xxhash64(F.lit(b), F.slice(F.col("sig"), b * rows_per_band + 1, rows_per_band))
            for b in range(bands)]).alias("buckets")).checkpoint()
    shared = _shared_buckets(signed.select("url", F.posexplode("buckets").alias("band", "bucket"))).checkpoint()
    buckets = shared.select("url", "band", "bucket")
    candidates = shared.filter(F.col("url") != F.col("head")).select("url", "head")
    # Shingle sets are nearly all of the data, and most pages share no bucket: theirs stay where they are stored.
    sets = pages_likely_among(signed.select("url", "shingles"), shared.select("url")).checkpoint()
    nodes = shared.select(F.col("url").alias("node")).distinct()
    links = _alike(candidates, sets, min_similarity)
    across = _alike(_pairs_across_groups(buckets, connected_components(nodes, links)), sets, min_similarity)
    groups = connected_components(nodes, links.unionByName(across)).filter(F.col("component_size") > 1)
    compared = groups.join(sets.toDF("node", "shingles"), "node").join(
        sets.toDF("component", "head_shingles"), "component")
    return compared.select(F.col("node").alias("url"), F.col("component").alias("group_url"),
                           F.col("component_size").alias("group_size"),
                           _jaccard("shingles", "head_shingles").alias("similarity"))
