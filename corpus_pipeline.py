"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import disclosure, jaccard, mixing, pieces, quality
from estatelens.llm.jobs import tokenizer_path
from estatelens.llm.storage import stored
from estatelens.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier trained on the folder's labels."""
    model = quality.train_quality_model(docs, read_table(spark, folder, "labels"))
    return quality.keep_good(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents whose 5-word shingles are 80 % alike, the one with the smallest doc_id."""
    return jaccard.drop_near_duplicates(docs, words=5, percent=80)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without personal data and the words that disclose it; n_chars follows the new text."""
    return disclosure.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def draw_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target token shares."""
    return mixing.mix_documents(docs, mixing.fit_topics(docs)).drop("mix")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document that is left."""
    return pieces.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", remove_personal_data),
    ("source mixture", draw_mixture),
    ("piece tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
