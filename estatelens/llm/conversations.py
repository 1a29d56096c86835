"""Repairing the order of roles in conversations with the fewest changes.

A well-formed conversation is empty, or an optional system turn followed by
user and assistant turns in pairs. Blank and repeated turns must go; others
may be kept, given another role or deleted, and empty turns may be inserted.

The cheapest repair is found by weighted interval parsing. For a span of
turns, the cell ``XY`` holds the cheapest (cost, edits) that lead from X
written last to Y written last, where B is the beginning, S a system, U a user
and A an assistant turn. The grammar is in Chomsky normal form: its rules are
``XZ -> XY YZ``, and a single turn gives the terminal cells, closed under
insertions before and after it. Cells are combined bottom-up by span length.
X and Y say all that the neighbours of a span need to know, so every split of
a span gives the same cell, and one in the middle will do. For the same
reason, a very long conversation is parsed in spans on many tasks.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.storage import stored
from estatelens.session import ship_library

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Turns parsed by one task call; also the number of parsed spans joined by one.
SPAN = 512

Cells = dict[str, tuple[int, str]]

# By the initial of the turn to write: what may have been written last, and what is then.
_WRITE = {"s": {"B": "S"}, "u": {"B": "U", "S": "U", "A": "U"}, "a": {"U": "A"}}
_CELL_TYPE = "array<struct<way string, cost long, audit string>>"
_INK = r"[^\x20\x09-\x0D]"
_FINISHED = r"[.!?][\x20\x09-\x0D]*\z"


def _join(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    both: Cells = {}
    for (start, middle), (cost, audit) in left.items():
        for end in "BSUA":
            if behind := right.get(middle + end):
                found = (cost + behind[0], audit + behind[1])
                if start + end not in both or found < both[start + end]:
                    both[start + end] = found
    return both


def _insertions() -> Cells:
    """Cells of an empty span: nothing, or one or two inserted turns (more never pay)."""
    one = {last + last: (0, "") for last in "BSUA"}
    for role in "ua":
        one |= {last + new: (INSERT_COST, "I") for last, new in _WRITE[role].items()}
    return _join(one, one)


@lru_cache(maxsize=None)
def _turn(mark: str) -> Cells:
    """Cells of one turn: '-' must go; else its role's initial (or o), as a capital if the text is truncated."""
    cells = {last + last: (DELETE_COST, "D") for last in "BSUA"}
    if mark != "-":
        extra = TRUNCATED_COST if mark.isupper() else 0
        for role in "ua":
            cells |= {last + new: (REROLE_COST + extra, "R") for last, new in _WRITE[role].items()}
        cells |= {last + new: (extra, "K") for last, new in _WRITE.get(mark.lower(), {}).items()}
    return _join(_join(_insertions(), cells), _insertions())


def _combine(spans: list[Cells]) -> Cells:
    """The cells of neighbouring spans, joined in pairs until one is left."""
    while len(spans) > 1:
        pairs = [_join(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(spans) - len(spans) % 2:]
    return spans[0]


@lru_cache(maxsize=10_000)
def parse_turns(marks: str) -> Cells:
    """The cells of a span given as one mark per turn (see ``_turn``)."""
    return _combine([_turn(mark) for mark in marks])


def _packed(cells: Cells) -> list[tuple[str, int, str]]:
    return [(way, cost, audit) for way, (cost, audit) in cells.items()]


def _parse(marks: pd.Series) -> pd.Series:
    return marks.map(lambda m: _packed(parse_turns(m)))


def _parse_spans(cells: pd.Series) -> pd.Series:
    """Joins the cells of neighbouring spans, given in one list with the number of their span."""
    def joined(listed: list[dict]) -> list[tuple[str, int, str]]:
        spans: dict[int, Cells] = {}
        for cell in listed:
            spans.setdefault(cell["part"], {})[cell["way"]] = (cell["cost"], cell["audit"])
        return _packed(_combine([spans[part] for part in sorted(spans)]))

    return cells.map(joined)


def _written(audit: pd.Series) -> pd.Series:
    """The turns that the edits leave: the original's number (null if inserted), and the new role, if any."""
    def turns(edits: str) -> list[tuple[int | None, str | None]]:
        left, pos = [], 0
        system = (len(edits) - edits.count("D")) % 2  # users and assistants come in pairs
        for edit in edits:
            if edit != "D":
                role = ("assistant", "user")[(len(left) - system) % 2 == 0]
                left.append((None if edit == "I" else pos, None if edit == "K" else role))
            pos += edit != "I"
        return left

    return audit.map(turns)


def number_turns(rows: DataFrame) -> DataFrame:
    """(conv, pos, turn, role, text): each conversation's rows numbered by turn, then role and text, nulls first.

    Rows are dealt by ranges of this order, so a conversation may span tasks.
    ``conv`` wraps conv_id, by which rows without one stay together.
    """
    order = ["conv", "turn", "role", "text"]
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.select(F.struct("conv_id").alias("conv"), "turn", *[
        F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartitionByRange(
        ranges, *order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), "ordered-turns")
    dealt = dealt.withColumn("range", F.shiftright("id", 33))
    pieces = dealt.groupBy("conv", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv").orderBy("range")) - F.col("n")
    return dealt.join(pieces.withColumn("before", before), ["conv", "range"]).select(
        "conv", (F.col("before") + F.col("id") - F.col("first")).alias("pos"), "turn", "role", "text")


def turn_faults(turns: DataFrame) -> DataFrame:
    """(conv, pos, turn, initial, fault) of numbered turns; fault is blank, duplicate, truncated or null."""
    marked = turns.select("conv", "pos", "turn", "role", F.sha2("text", 256).alias("digest"),
                          F.when(~F.col("text").rlike(_INK), "blank").when(~F.col("text").rlike(_FINISHED), "truncated")
                          .alias("own"))
    first = marked.groupBy("conv", "role", "digest").agg(F.min("pos").alias("pos")).select("conv", "pos", F.lit(True).alias("new"))
    fault = F.when((F.col("own") == "blank") | F.col("new"), F.col("own")).otherwise("duplicate")
    return marked.join(first, ["conv", "pos"], "left").select(
        "conv", "pos", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


def _mark() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNotNull(), "-").otherwise(role)


def cheapest_edits(faults: DataFrame, span: int = SPAN) -> DataFrame:
    """(conv, cost, audit): each conversation's cheapest repair as one letter per edit, in order.

    K keeps a turn, R gives it another role, D deletes it and I inserts an
    empty one. Of equally cheap repairs, the first in ASCII order counts.
    """
    listed = F.sort_array(F.collect_list(F.struct("pos", _mark().alias("mark"))))
    cells = stored(faults.groupBy("conv", F.floor(F.col("pos") / span).alias("part")).agg(
        F.array_join(F.transform(listed, lambda t: t["mark"]), "").alias("marks")).select(
        "conv", "part", F.pandas_udf(_parse, _CELL_TYPE)("marks").alias("cells")), "parsed-spans")
    while not cells.filter("part > 0").isEmpty():
        listed = cells.select("conv", "part", F.inline("cells")).groupBy("conv", F.floor(F.col("part") / span).alias(
            "whole")).agg(F.collect_list(F.struct("part", "way", "cost", "audit")).alias("cells"))
        cells = stored(listed.select("conv", F.col("whole").alias("part"), F.pandas_udf(_parse_spans, _CELL_TYPE)(
            "cells").alias("cells")), "parsed-spans")
    whole = F.filter("cells", lambda c: c["way"].isin("BB", "BA"))
    best = F.array_min(F.transform(whole, lambda c: F.struct(c["cost"].alias("cost"), c["audit"].alias("audit"))))
    return cells.select("conv", best.alias("best")).select("conv", "best.*")


def repair_conversations(rows: DataFrame, span: int = SPAN) -> tuple[DataFrame, DataFrame]:
    """(report, turns): what is wrong with each conversation and how it is mended, and the mended turns.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Rows of one turn are ordered by role and text. The report has
    one row per conv_id: gaps (missing turn numbers), blank, duplicate and
    truncated (turns by their first fault), illegal (neighbours whose roles
    may not follow each other), cost and audit (see ``cheapest_edits``). The
    turns have conv_id, turn (from 0), role and text. A null role or text is
    read as an empty one, null turns come first, and rows without conv_id form
    one conversation. An empty table gives two empty results.
    """
    ship_library(rows.sparkSession)
    turns = stored(number_turns(rows), "turns")
    faults = stored(turn_faults(turns), "turn-faults")
    edits = stored(cheapest_edits(faults, span), "edits")

    after = faults.select("conv", (F.col("pos") + 1).alias("pos"), F.col("initial").alias("before"))
    illegal = faults.join(after, ["conv", "pos"]).groupBy("conv").agg(
        F.count_if(~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"))
    present = faults.groupBy("conv", "turn").agg(
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")])
    counts = present.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")])
    report = counts.join(illegal, "conv", "left").join(edits, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).alias("illegal"),
        "cost", "audit")

    left = F.pandas_udf(_written, "array<struct<pos long, role string>>")("audit")
    written = edits.select("conv", F.posexplode(left).alias("place", "new")).select(
        "conv", "place", F.col("new.pos").alias("pos"), F.col("new.role").alias("new_role"))
    mended = written.join(turns.select("conv", "pos", "role", "text"), ["conv", "pos"], "left").select(
        "conv.conv_id", F.col("place").alias("turn"), F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return report, mended
