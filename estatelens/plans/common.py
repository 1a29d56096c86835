"""Shared inputs of the reporting jobs: staged feeds and the cohort of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from estatelens.functions.rules import KeywordRule, load_rules
from estatelens.market import DEFAULT_CITY, DEFAULT_RULES, MarketRules
from estatelens.operators.cohort import residential_cohort
from estatelens.operators.staging import stage_listings
from estatelens.tables import read_raw, read_table


def district_rules(spark: SparkSession, folder: str, rule_set: str = "lga") -> list[KeywordRule]:
    """The ordered rules of one rule set of a folder's ``area_rules`` table, as they are now."""
    return load_rules(read_table(spark, folder, "area_rules"), rule_set)


def staged_feeds(spark: SparkSession, folder: str, city: str = DEFAULT_CITY,
                 keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Staged rent and staged sale rows of a data folder."""
    lga = district_rules(spark, folder)
    rent = stage_listings(read_raw(spark, folder, "rent"), lga, "rent", city, keep)
    sale = stage_listings(read_raw(spark, folder, "sale"), lga, "sale", city, keep)
    return rent, sale


def staged_union(spark: SparkSession, folder: str, city: str = DEFAULT_CITY, keep: Sequence[str] = ()) -> DataFrame:
    rent, sale = staged_feeds(spark, folder, city, keep)
    return rent.unionByName(sale)


def cohort_of(spark: SparkSession, folder: str, rules: MarketRules = DEFAULT_RULES, city: str = DEFAULT_CITY,
              keep: Sequence[str] = ()) -> DataFrame:
    """The residential cohort of a data folder."""
    lga = district_rules(spark, folder)
    rent = stage_listings(read_raw(spark, folder, "rent"), lga, "rent", city, keep)
    sale = stage_listings(read_raw(spark, folder, "sale"), lga, "sale", city, keep)
    return residential_cohort(rent, sale, rules, districts=[r.label for r in lga])
