"""Ordered keyword rules: the first rule whose keyword occurs in a text wins.

Rules are configuration, kept in a small table. A rule set becomes one
``CASE WHEN`` over ``lower(text)``, evaluated by Spark itself with no join or
shuffle: the label of the smallest priority whose keyword is a substring,
matches inside words included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeywordRule:
    priority: int
    keyword: str
    label: str


def load_rules(rules: DataFrame, rule_set: str) -> list[KeywordRule]:
    """The rules of one set in priority order; repeated rows count once."""
    rows = (rules.filter((F.col("rule_set") == rule_set) & F.col("keyword").isNotNull())
            .select("priority", "keyword", "label").distinct().collect())
    ordered = sorted(rows, key=lambda r: (r["priority"], r["keyword"], r["label"]))
    return [KeywordRule(int(r["priority"]), r["keyword"], r["label"]) for r in ordered]


def sql_literal(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_sql(lowered_sql: str, rules: list[KeywordRule]) -> str:
    """``CASE WHEN contains(<lowered>, kw1) THEN label1 ... END`` as SQL text.

    Sent to Spark as one expression string, so building it costs one call
    however many rules there are.
    """
    if not rules:
        return "CAST(NULL AS STRING)"
    branches = " ".join(f"WHEN contains({lowered_sql}, {sql_literal(r.keyword)}) THEN {sql_literal(r.label)}"
                        for r in rules)
    return f"CASE {branches} END"


def first_match_label(text: str, rules: list[KeywordRule]) -> Column:
    """The label of the first rule (by priority) whose keyword occurs in the lower-cased column ``text``."""
    return F.expr(case_sql(f"lower(`{text}`)", rules))
