"""Small document tables for the tests, with columns beyond those that operators need."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, mix string"


def documents(spark, texts):
    """A table of ``texts`` by doc_id; n_words and mix clash with columns that operators return."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or ""), "own", "own")
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Invented words without meaning."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(words))
