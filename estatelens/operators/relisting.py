"""Listings that are probably one property relisted under several URLs.

Two URLs are linked when a row of each has the same signature: feed, loosely
normalised location, property type, bedrooms and price as written. Groups are
the connected components of those links (:mod:`estatelens.operators.graph`),
so a property relisted many times costs one key, not a pair per two URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import collapse_space
from estatelens.operators.graph import connected_components


def signature(rows: DataFrame) -> Column:
    """A row's relisting signature as a digest, NULL when a part is missing or the location is ``N/A``."""
    location = collapse_space(F.lower(F.col("location")))
    parts = [F.col("listing_type"), location, F.col("property_type"), F.col("bedrooms"), F.col("price")]
    complete = (F.col("location").isNotNull() & (F.col("location") != "N/A") & F.col("property_type").isNotNull()
                & F.col("bedrooms").isNotNull() & F.col("price").isNotNull())
    return F.when(complete, F.sha2(F.to_json(F.array(*parts)), 256))


def relisting_groups(rows: DataFrame) -> DataFrame:
    """(listing_url, group_url, group_size) for every non-NULL URL of the tagged raw rows."""
    keyed = rows.filter(F.col("listing_url").isNotNull())
    nodes = keyed.select(F.col("listing_url").alias("node")).distinct()
    links = keyed.select(F.col("listing_url").alias("node"), signature(keyed).alias("key")).filter(
        F.col("key").isNotNull())
    groups = connected_components(nodes, links)
    return groups.select(F.col("node").alias("listing_url"), F.col("component").alias("group_url"),
                         F.col("component_size").alias("group_size"))
