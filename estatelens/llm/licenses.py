"""License notices in texts, found by an exact set-similarity join with SQL expressions only.

Two searches share one reading of the text as lower-case words. *Phrases* are
short fixed word sequences, located exactly. *Templates* are whole notices: a
text carries a template's label when a window of it contains at least
``containment`` of the template's distinct words. Windows are a few times as long
as the template and overlap; line breaks don't matter, as notices are often
wrapped or broken by an empty line.

The join first finds texts that contain enough of a template anywhere. It orders
template words by how many texts hold them, rarest first. A text that contains
enough of a template must then hold one of the template's first few words, so
only texts with such a *prefix* word are looked at. For each, a length filter and
a positional filter (enough template words left on both sides after the first
common one) precede the count of common words, which happens once per text and
template. The few pairs that are left are then searched window by window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short phrases and the labels they give.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

# Usual wordings of license notices and the labels they give.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. Unless required by applicable law "
                   "or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
CONTAINMENT = 0.9
# Length of a window in template lengths. One starts every template length, so a notice into which as many words were
# put as it has itself still lies in one window.
WINDOW_LENGTH = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and letters parts words; all other characters belong to them.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced_words(text: Column) -> Column:
    """The text's words, lower case in A-Z, with one space between them."""
    return F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS, " "))


def _word_count(spaced: Column) -> Column:
    """Words in a string where each has one space of its own."""
    return (F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels) with base_labels as a sorted array."""
    padded = docs.select("doc_id", F.concat(F.lit(" "), _spaced_words(F.coalesce("text", F.lit(""))), F.lit(" ")).alias(
        "words")).withColumn("n_words", F.when(F.col("words") == "  ", 0).otherwise(_word_count(F.col("words")) - 1))
    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases:
        needle, size = f" {phrase} ", phrase.count(" ") + 1
        found = F.contains("words", F.lit(needle))
        places.append(F.when(found, F.regexp_count("words", F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(found, _word_count(F.substring_index("words", needle, 1))))
        lasts.append(F.when(found, F.col("n_words") - size - _word_count(F.substring_index("words", needle, -1))))
        labels.append(F.when(found, F.lit(label)))
    return padded.select("doc_id", "n_words", sum(places, F.lit(0).cast("long")).alias("n_base"),
                         F.array_min(F.array(*firsts)).alias("first_word"),
                         F.array_max(F.array(*lasts)).alias("last_word"),
                         F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"))


def _literals(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def template_blocks(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, first_word, label, score): every window that contains enough of a template's words.

    ``first_word`` is the window's start, in words from 0, and ``score`` the
    share of the template's distinct words that it holds. ``templates`` is a
    list of notices; its words are sent along with the query.
    """
    spark = docs.sparkSession
    notices = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"))
                                                       for i, (_, text) in enumerate(templates)])))
    words_of = {r["template"]: r["words"] for r in notices.select(
        "template", F.split(_spaced_words(F.col("text")), " ").alias("words")).collect()}
    lengths = {i: len(words) for i, words in words_of.items()}
    words_of = {i: list(dict.fromkeys(words)) for i, words in words_of.items()}
    vocabulary = sorted({w for words in words_of.values() for w in words})

    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.split(_spaced_words(F.col("text")), " ").alias("words"))
    held = texts.select(F.explode(F.array_intersect(_literals(vocabulary), "words")).alias("word"))
    holders = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # a row per template word at most
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (holders.get(w, 0), w)))}

    entries, prefix_words = [], set()
    for i, (label, _) in enumerate(templates):
        words = sorted(words_of[i], key=rank.__getitem__)
        needed = -int(-containment * len(words) // 1)
        for at, word in enumerate(words[:len(words) - needed + 1]):
            prefix_words.add(word)
            entries.append(F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"), F.lit(at).alias("at"),
                                    F.lit(lengths[i]).alias("length"), F.lit(needed).alias("needed"), _literals(words).alias("template_words")))
    if not entries:
        return docs.select("doc_id", F.lit(0).alias("first_word"), F.lit("").alias("label"), F.lit(0.0).alias("score")).limit(0)
    index = spark.range(1).select(F.inline(F.array(*entries)))

    # Words outside the templates come first in the order, so what follows them is all that templates can share.
    in_order = texts.filter(F.arrays_overlap("words", _literals(sorted(prefix_words)))).select(
        "doc_id", "words", F.array_intersect(_literals(sorted(vocabulary, key=rank.__getitem__)), "words").alias("held"))
    pairs = in_order.select("doc_id", "words", "held", F.explode(
        F.array_intersect("held", _literals(sorted(prefix_words)))).alias("word")).join(F.broadcast(index), "word")
    size = F.size("template_words")
    behind = F.size("held") - F.array_position("held", F.col("word")) + 1
    near = pairs.filter((F.size("held") >= F.col("needed")) & (F.least(size - F.col("at"), behind) >= F.col("needed")))
    common = near.withColumn("common", F.array_intersect("template_words", "held")).filter(
        (F.element_at("common", 1) == F.col("word")) & (F.size("common") >= F.col("needed")))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.col("length"))
    windows = common.select("doc_id", "words", "label", "length", "needed", "template_words",
                            F.explode(starts).alias("first_word"))
    shared = F.size(F.array_intersect("template_words", F.slice(
        "words", F.col("first_word") + 1, WINDOW_LENGTH * F.col("length"))))
    return windows.withColumn("shared", shared).filter(F.col("shared") >= F.col("needed")).select(
        "doc_id", "first_word", "label", (F.col("shared") / size).alias("score"))


def license_mentions(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                     templates: Sequence[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices of every document of ``docs`` (doc_id unique, text).

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (smallest and largest start of a phrase, in words from 0; null
    without one), base_labels, labels (sorted, comma-joined; the second with
    the notices' labels) and score: the largest share of a phrase or notice
    that the text holds, 0 without any. A null text counts as an empty one.
    """
    notices = template_blocks(docs, templates, containment).groupBy("doc_id").agg(
        F.collect_set("label").alias("found"), F.max("score").alias("found_score"))
    joined = phrase_places(docs, phrases).join(notices, "doc_id", "left")
    every = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("found_score", F.lit(0.0))).alias("score"))
