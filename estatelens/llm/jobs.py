"""The text-preparation jobs over the tables of a data folder, each ``(spark, folder) -> DataFrame``.

Every job reads its whole table with the operator's production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (conversations, disclosure, graph_index, jaccard, lexical_search, licenses, main_text, mixing,
                            pieces, quality, repeats, token_store, urls)
from estatelens.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its exact text."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, probability of being good text and verdict for every document."""
    docs = read_table(spark, folder, "documents")
    return quality.judge_quality(docs, quality.train_quality_model(docs, read_table(spark, folder, "labels")))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document written to token files, and each document's place and checksum."""
    return token_store.token_digests(token_store.write_token_files(
        read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and group of near-identical documents."""
    return jaccard.near_duplicate_groups(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_mentions(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's URL."""
    return urls.judge_urls(read_table(spark, folder, "pages"), urls.train_url_model(spark))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"), main_text.train_block_tree(spark))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet tempered token shares."""
    docs = read_table(spark, folder, "documents")
    return mixing.mix_documents(docs, mixing.fit_topics(docs)).select("doc_id", "source", "lang", "mix.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document.

    base_sha256 is the digest of the pattern spans written as kind:start:end;
    ``spans`` lists them so, with the disclosing words at the end.
    """
    found = disclosure.find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in disclosure.KINDS],
                        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.concat("spans", "word_spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest stored embeddings of every embedding whose vec_id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return graph_index.nearest(graph_index.build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document, and the digest of the words left once repeated passages are cut out."""
    cleaned = repeats.remove_repeats(read_table(spark, folder, "documents"))
    one_spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(one_spaced, 256).alias("kept_sha256"))


def conversation_repairs(rows: DataFrame, names: DataFrame) -> DataFrame:
    """The repair report for each conv_id of ``names``, with a digest of its repaired ``role:text`` lines."""
    report, turns = conversations.repair_conversations(rows)
    line = F.struct("turn", F.concat_ws(":", "role", "text").alias("line"))
    texts = turns.groupBy("conv_id").agg(F.array_join(
        F.transform(F.sort_array(F.collect_list(line)), lambda t: t["line"]), "\n").alias("lines"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    joined = names.alias("all").join(report.alias("r"), F.expr("all.conv_id <=> r.conv_id"), "left").join(
        texts.alias("t"), F.expr("all.conv_id <=> t.conv_id"), "left")
    return joined.select("all.conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the terms of each benchmark passage."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
