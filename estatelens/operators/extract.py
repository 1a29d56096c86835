"""Extraction: stored pages to listing fields, as Spark jobs over a page table.

One Arrow-batched UDF pass tokenizes each page (:mod:`estatelens.functions.html`)
and returns its raw pieces; labelling cells, picking the last cell per field,
stripping white space and the ``N/A`` defaults are native expressions. The
UDFs are marked non-deterministic so a filter on their output cannot make
Spark run them twice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.html import card_agents, card_links, listing_fields
from estatelens.functions.text import empty_to_null, strip_space
from estatelens.schemas import SCRAPED_COLUMNS
from estatelens.session import ship_library, spread_for_python

PAGE_PIECES_TYPE = T.StructType([
    T.StructField("address", T.StringType(), True),
    T.StructField("price", T.StringType(), True),
    T.StructField("currency", T.StringType(), True),
    T.StructField("cells", T.ArrayType(T.StringType(), True), True),
])

# Cell labels in the order they are tested, with the column each one fills;
# the first label a cell contains (case-sensitive) decides its column.
CELL_LABELS = (
    ("Market Status:", "status"),
    ("Bedrooms:", "bedrooms"),
    ("Bathrooms:", "bathrooms"),
    ("Toilets:", "toilets"),
    ("Type:", "property_type"),
    ("Servicing", "is_serviced"),
    ("Furnishing:", "is_furnished"),
    ("Sharing:", "is_shared"),
    ("Total Area:", "total_area"),
    ("Covered Area:", "covered_area"),
)
VALUE_FIELDS = ("status", "bedrooms", "bathrooms", "toilets", "property_type", "total_area", "covered_area")
FLAG_FIELDS = ("is_serviced", "is_furnished", "is_shared")
MISSING = "N/A"


def _page_pieces(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([listing_fields(h) for h in html], columns=["address", "price", "currency", "cells"])


def _card_hrefs(html: pd.Series) -> pd.Series:
    return pd.Series([card_links(h) for h in html], dtype=object)


def _card_offers(html: pd.Series) -> pd.Series:
    return pd.Series([None if h is None else [{"href": link, "agent": agent} for link, agent in card_agents(h)]
                      for h in html], dtype=object)


page_pieces = F.pandas_udf(_page_pieces, PAGE_PIECES_TYPE).asNondeterministic()
card_hrefs = F.pandas_udf(_card_hrefs, T.ArrayType(T.StringType(), True)).asNondeterministic()
card_offers = F.pandas_udf(_card_offers, T.ArrayType(T.StructType(
    [T.StructField("href", T.StringType()), T.StructField("agent", T.StringType())]))).asNondeterministic()


def _cell_label(cell: Column) -> Column:
    expr = None
    for text, field in CELL_LABELS:
        hit = cell.contains(text)
        expr = F.when(hit, F.lit(field)) if expr is None else expr.when(hit, F.lit(field))
    return expr


def labelled_cells(cells: Column) -> Column:
    """Each cell as (label, value): value is the stripped text between its first and second colon."""
    return F.transform(cells, lambda c: F.struct(_cell_label(c).alias("label"),
                                                 strip_space(F.split_part(c, F.lit(":"), F.lit(2))).alias("value")))


def _last_value(labelled: Column, field: str) -> Column:
    return F.try_element_at(F.filter(labelled, lambda x: x["label"] == field), F.lit(-1))["value"]


def _flag(labelled: Column, field: str) -> Column:
    return F.when(F.exists(labelled, lambda x: x["label"] == field), F.lit("yes"))


def with_pieces(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the parsed ``_pieces`` struct and its ``_labelled`` cells; pages without html get NULL for both.

    The cells are a column of their own, so that they are labelled once and not for each field.
    """
    ship_library(pages.sparkSession)
    return spread_for_python(pages).withColumn(
        "_pieces", F.when(F.col(html_col).isNotNull(), page_pieces(F.col(html_col)))).withColumn(
        "_labelled", labelled_cells(F.col("_pieces.cells")))


def address_of(pieces: Column) -> Column:
    return F.coalesce(strip_space(pieces["address"]), F.lit(MISSING))


def price_of(pieces: Column) -> Column:
    return F.coalesce(pieces["price"], F.lit(MISSING))


def currency_of(pieces: Column) -> Column:
    return F.coalesce(pieces["currency"], F.lit(MISSING))


def field_columns(pieces: Column, labelled: Column) -> dict[str, Column]:
    """All 13 scraped fields from parsed pieces and labelled cells, exactly as extracted (empty strings kept)."""
    out = {"location": address_of(pieces), "price": price_of(pieces), "currency": currency_of(pieces)}
    for field in VALUE_FIELDS:
        out[field] = _last_value(labelled, field)
    for field in FLAG_FIELDS:
        out[field] = _flag(labelled, field)
    return out


def extract_address(pages: DataFrame) -> DataFrame:
    parsed = with_pieces(pages.filter(F.col("html").isNotNull()).select("url", "html"))
    return parsed.select("url", address_of(F.col("_pieces")).alias("location"))


def extract_price_currency(pages: DataFrame) -> DataFrame:
    parsed = with_pieces(pages.filter(F.col("html").isNotNull()).select("url", "html"))
    pieces = F.col("_pieces")
    return parsed.select("url", price_of(pieces).alias("price"), currency_of(pieces).alias("currency"))


def extract_attributes(pages: DataFrame) -> DataFrame:
    parsed = with_pieces(pages.filter(F.col("html").isNotNull()).select("url", "html"))
    fields = field_columns(F.col("_pieces"), F.col("_labelled"))
    return parsed.select("url", *[fields[f].alias(f) for f in VALUE_FIELDS])


def extract_flags(pages: DataFrame) -> DataFrame:
    parsed = with_pieces(pages.filter(F.col("html").isNotNull()).select("url", "html"))
    fields = field_columns(F.col("_pieces"), F.col("_labelled"))
    return parsed.select("url", *[fields[f].alias(f) for f in FLAG_FIELDS])


def page_records(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One 13-field record per stored page with html, keyed by url; empty strings become NULL.

    Pages are parsed where they are stored: only these small records, never
    the html, move in later joins.
    """
    parsed = with_pieces(pages.filter(F.col("html").isNotNull()).select("url", "html", *keep))
    fields = field_columns(F.col("_pieces"), F.col("_labelled"))
    return parsed.select("url", *[empty_to_null(fields[c]).alias(c) for c in SCRAPED_COLUMNS], *keep)


def unresolved_record() -> list[Column]:
    """The record of a link whose page could not be read: ``N/A`` markers, the rest NULL."""
    out = []
    for c in SCRAPED_COLUMNS:
        value = F.lit(MISSING) if c in ("location", "price", "currency") else F.lit(None).cast("string")
        out.append(value.alias(c))
    return out
