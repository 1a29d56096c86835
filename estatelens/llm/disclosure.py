"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Removing them may not be enough: if a word occurs almost only together with
one of those values, a reader who knows other documents can restore the value
from the word. The corpus tells how strongly: the pointwise mutual information
of word and value, as a share of all the information that the value carries

    log(P(word, value) / (P(word) P(value))) / -log P(value)

is 1 when the word implies the value and 0 when they are independent; P counts
whole documents. Words whose share reaches a threshold are found in every text,
with or without the value, and are generalised (numbers) or removed (all others).
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import stored
from estatelens.session import ship_library

KINDS = ("email", "ip", "card", "phone")
# Kind of the spans that hold a disclosing word.
WORD_KIND = "word"
# Documents of different wording in which a word must accompany a value before it counts.
MIN_SUPPORT = 3
DISCLOSURE = 0.9

_EMAIL_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never starts inside a run of digits, so that a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
# Words of the co-occurrence counts, in lower case: ASCII letters and digits and all characters beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(_UPPER, _LOWER)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans: from each ``@``, the name before it and the host behind it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _EMAIL_NAME_CHARS:
            start -= 1
        match = _EMAIL_HOST.match(text, at) if start < at else None
        if match:
            free = match.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind in the order of KINDS, then start; in characters, end exclusive."""
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in
                     (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def _free_words(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """(word, start, end) of the words that touch no span."""
    taken = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in taken]
    ends = list(accumulate((end for _, end in taken), max))
    for m in _WORD.finditer(text.translate(_TO_LOWER)):
        before = bisect_right(starts, m.end() - 1)
        if not before or ends[before - 1] <= m.start():
            yield m[0], *m.span()


def _value(text: str, kind: str, start: int, end: int) -> str:
    """A value's kind and its usual form, in which different spellings are equal."""
    found = text[start:end]
    return f"{kind}:{found.lower() if kind == 'email' else _NOT_DIGIT.sub('.' if kind == 'ip' else '', found)}"


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, wording, values, words, hidden) of every document.

    The last four are empty without spans: a hash of all words, the distinct
    values, the distinct words outside the spans, and those only inside them.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, wordings, values, words, hidden = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                found = personal_spans(text or "")
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                every = _WORD.findall(text.translate(_TO_LOWER)) if found else []
                free = {word for word, _, _ in _free_words(text, found)} if found else set()
                wordings.append(xxhash.xxh3_64_intdigest(" ".join(every)) >> 1 if found else None)
                values.append(list({_value(text, *s) for s in found}))
                words.append(list(free))
                hidden.append(list(set(every) - free))
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, _SPAN_TYPE), pa.array(wordings, pa.int64()),
                 pa.array(values, strings), pa.array(words, strings), pa.array(hidden, strings)],
                names=["doc_id", "spans", "wording", "values", "words", "hidden"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id long, spans {_SPANS}, wording long, values array<string>, words array<string>, hidden array<string>")


def _distinct_words() -> Column:
    return F.array_distinct(F.split(F.translate("text", _UPPER, _LOWER), _BETWEEN_WORDS))


def _disclosing(scanned: DataFrame, docs: DataFrame, threshold: float, min_support: int) -> DataFrame:
    """The words that give some value away."""
    total = F.lit(float(scanned.count()))
    held = scanned.filter(F.size("spans") > 0)
    found = held.select("doc_id", F.explode("values").alias("value"))
    # A value in fewer documents can't reach the support with any word.
    values = stored(found.groupBy("value").agg(F.count(F.lit(1)).alias("value_docs")).filter(
        (F.col("value_docs") >= min_support) & (F.col("value_docs") < total)), "repeated-values")
    # Copies of a text hold the same values and words, so one of them stands for their wording.
    firsts = held.groupBy("wording").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(1).alias("first"))
    pairs = stored(found.join(values, "value", "left_semi").join(held.select("doc_id", "words"), "doc_id").join(
        firsts, "doc_id", "left").select("value", "first", F.explode("words").alias("word")).groupBy("value", "word").agg(
        F.count(F.lit(1)).alias("together"), F.sum("first").alias("wordings")).filter(
        F.col("wordings") >= min_support), "word-pairs")
    # Counted before the join, so that a frequent word is one row there.
    spread = docs.select(F.explode(_distinct_words()).alias("word"), F.lit(1).alias("n")).unionByName(
        held.select(F.explode("hidden").alias("word"), F.lit(-1).alias("n"))).groupBy("word").agg(
        F.sum("n").alias("word_docs"))
    shared = F.log(F.col("together") * total / (F.col("word_docs") * F.col("value_docs")))
    return pairs.join(values, "value").join(spread, "word").filter(
        shared >= threshold * F.log(total / F.col("value_docs"))).select("word").distinct()


def _word_spans(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(doc_id, word_spans) of the documents that hold any of ``words`` outside personal data."""
    holders = stored(docs.select("doc_id", F.explode(_distinct_words()).alias("word")).join(
        words, "word", "left_semi").groupBy("doc_id").agg(F.collect_list("word").alias("held")), "word-holders")

    @F.pandas_udf(_SPANS)
    def places(text: pd.Series, held: pd.Series) -> pd.Series:
        out = []
        for t, wanted in zip(text, map(set, held)):
            out.append([{"kind": WORD_KIND, "start": start, "end": end}
                        for word, start, end in _free_words(t, personal_spans(t)) if word in wanted])
        return pd.Series(out, dtype=object)

    return docs.select("doc_id", "text").join(holders, "doc_id").select("doc_id", places("text", "held").alias("word_spans"))


def find_personal_data(docs: DataFrame, threshold: float = DISCLOSURE, min_support: int = MIN_SUPPORT) -> DataFrame:
    """(doc_id, spans, word_spans) of every document of ``docs`` (doc_id unique, text).

    Both are arrays of kind, start and end: personal data by kind and start,
    and all places of words that disclose a value of any document. A null text
    has neither.
    """
    ship_library(docs.sparkSession)
    scanned = stored(_scan(docs), "personal-spans")
    known = stored(_disclosing(scanned, docs, threshold, min_support), "disclosing-words")
    return scanned.select("doc_id", "spans").join(_word_spans(docs, known), "doc_id", "left").withColumn(
        "word_spans", F.coalesce("word_spans", F.array().cast(_SPANS)))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with personal data replaced by its kind, disclosing numbers generalised and other words removed."""
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if end <= at:
            continue
        parts.append(text[at:max(at, start)])
        if kind != WORD_KIND:
            parts.append(f"[{kind.upper()}]")
        elif any(c.isdigit() for c in text[start:end]):
            parts.append("[NUMBER]")
        at = end
    return "".join(parts) + text[at:]


def sanitise(docs: DataFrame, threshold: float = DISCLOSURE, min_support: int = MIN_SUPPORT) -> DataFrame:
    """``docs`` with personal data and disclosing words taken out of ``text``; rows and columns stay the same."""
    found = find_personal_data(docs, threshold, min_support).select(
        F.col("doc_id").alias("found_in"), F.concat("spans", "word_spans").alias("found")).filter(F.size("found") > 0)

    @F.pandas_udf("string")
    def clean(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else redact(t, [(x["kind"], x["start"], x["end"]) for x in s])
                          for t, s in zip(text, spans)], dtype=object)

    joined = docs.join(stored(found, "found-spans"), F.col("doc_id") == F.col("found_in"), "left")
    return joined.withColumn("text", clean("text", "found")).select(docs.columns)
