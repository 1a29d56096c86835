"""Staging: type, filter and classify the raw listings of one feed.

A raw row is staged when it has a price (not ``N/A``), lies in the city and is
not land. Its room counts, areas and price are read as numbers; a row holding
a number that cannot be read goes to quarantine with the names of the failing
columns instead of failing the job. Every step is a native expression, so the
whole staging step is one scan-filter-project stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numbers import area_text, bad_count, bad_number, read_count, read_double
from estatelens.functions.rules import KeywordRule, first_match_label
from estatelens.market import DEFAULT_CITY
from estatelens.schemas import SCRAPED_COLUMNS, STAGED_COLUMNS

COUNT_COLUMNS = ("bedrooms", "bathrooms", "toilets")
AREA_COLUMNS = ("total_area", "covered_area")
# Order in which failing columns are reported.
NUMERIC_COLUMNS = COUNT_COLUMNS + AREA_COLUMNS + ("price",)


def is_priced() -> Column:
    """Price present and not the ``N/A`` marker (case-sensitive)."""
    return F.col("price").isNotNull() & ~F.col("price").contains("N/A")


def in_city(city: str = DEFAULT_CITY) -> Column:
    return F.lower(F.col("location")).contains(city)


def not_land() -> Column:
    """A known property type that is not land, in any case."""
    return F.col("property_type").isNotNull() & ~F.lower(F.col("property_type")).contains("land")


def staging_filter(city: str = DEFAULT_CITY) -> Column:
    return is_priced() & in_city(city) & not_land()


def _numeric_text(name: str) -> Column:
    """The text of a numeric column as the staging step reads it."""
    col = F.col(name)
    return area_text(col) if name in AREA_COLUMNS else col


def _is_bad(name: str) -> Column:
    """True when a numeric column holds a value that cannot be read."""
    return bad_count(F.col(name)) if name in COUNT_COLUMNS else bad_number(_numeric_text(name))


def bad_columns() -> Column:
    """Names of the numeric columns whose present value is not a number, in report order."""
    flagged = F.array(*[F.when(_is_bad(c), F.lit(c)) for c in NUMERIC_COLUMNS])
    return F.filter(flagged, lambda name: name.isNotNull())


def has_bad_number() -> Column:
    cond = None
    for c in NUMERIC_COLUMNS:
        term = _is_bad(c)
        cond = term if cond is None else cond | term
    return cond


def _typed_columns(lga_rules: Sequence[KeywordRule], feed: str) -> list[Column]:
    typed = {
        "location": F.col("location"),
        "lga": first_match_label("location", list(lga_rules)).alias("lga"),
        "listing_type": F.lit(feed).alias("listing_type"),
    }
    for c in COUNT_COLUMNS:
        typed[c] = read_count(F.col(c)).alias(c)
    for c in AREA_COLUMNS:
        typed[c] = read_double(area_text(F.col(c))).alias(c)
    typed["price"] = read_double(F.col("price")).alias("price")
    return [typed.get(c, F.col(c)) for c in STAGED_COLUMNS]


def stage_listings(raw: DataFrame, lga_rules: Sequence[KeywordRule], feed: str, city: str = DEFAULT_CITY,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Staged rows of one feed in the staging column order, quarantined rows left out.

    ``keep`` names raw columns (such as ``source_file``) carried after the
    staging columns for jobs that need them.
    """
    kept = raw.filter(staging_filter(city) & ~has_bad_number())
    return kept.select(*_typed_columns(lga_rules, feed), *[F.col(c) for c in keep])


def quarantined_listings(raw: DataFrame, feed: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Rows that pass the staging filters but hold an unreadable number.

    The 13 scraped columns are unchanged, followed by the feed, the chunk file
    and the failing column names.
    """
    return (raw.filter(staging_filter(city) & has_bad_number())
            .select(*SCRAPED_COLUMNS, F.lit(feed).alias("listing_type"), "source_file",
                    bad_columns().alias("bad_columns")))
