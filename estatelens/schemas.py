"""Column layouts of every relation the library reads or writes.

Timestamps are wall-clock times stored without a zone; they are declared as
Spark ``TIMESTAMP`` and read in a UTC session (see ``estatelens.session``),
so their wall-clock values are kept.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 scraped fields, in the order the listing CSV files are written.
SCRAPED_COLUMNS = (
    "location",
    "status",
    "bedrooms",
    "bathrooms",
    "toilets",
    "property_type",
    "is_furnished",
    "is_serviced",
    "is_shared",
    "total_area",
    "covered_area",
    "price",
    "currency",
)

# Landing metadata that ingest adds after the scraped fields.
LANDING_COLUMNS = ("listing_url", "source_file", "scraped_at")

RAW_COLUMNS = SCRAPED_COLUMNS + LANDING_COLUMNS

SCRAPED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SCRAPED_COLUMNS])

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SCRAPED_COLUMNS + ("listing_url", "source_file")]
    + [T.StructField("scraped_at", T.TimestampType(), True)]
)

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType(), True),
        T.StructField("lga", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("bedrooms", T.LongType(), True),
        T.StructField("bathrooms", T.LongType(), True),
        T.StructField("toilets", T.LongType(), True),
        T.StructField("property_type", T.StringType(), True),
        T.StructField("is_furnished", T.StringType(), True),
        T.StructField("is_serviced", T.StringType(), True),
        T.StructField("is_shared", T.StringType(), True),
        T.StructField("total_area", T.DoubleType(), True),
        T.StructField("covered_area", T.DoubleType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("listing_type", T.StringType(), True),
    ]
)

STAGED_COLUMNS = tuple(f.name for f in STAGED_SCHEMA.fields)

CRAWL_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("base_url", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("start_page", T.IntegerType(), True),
        T.StructField("end_page", T.IntegerType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("run_date", T.DateType(), True),
    ]
)

CRAWLED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType(), True),
        T.StructField("status_code", T.IntegerType(), True),
        T.StructField("html", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

AREA_RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_set", T.StringType(), True),
        T.StructField("priority", T.IntegerType(), True),
        T.StructField("keyword", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
    ]
)

SCHEMA_FIELD_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("field_name", T.StringType(), True),
        T.StructField("field_type", T.StringType(), True),
        T.StructField("field_mode", T.StringType(), True),
    ]
)

# Declared schemas of the stored tables, by table name.
TABLE_SCHEMAS = {
    "rent_listings_raw": RAW_SCHEMA,
    "sale_listings_raw": RAW_SCHEMA,
    "crawl_requests": CRAWL_REQUEST_SCHEMA,
    "crawled_pages": CRAWLED_PAGE_SCHEMA,
    "reposted_pages": CRAWLED_PAGE_SCHEMA,
    "area_rules": AREA_RULE_SCHEMA,
    "schema_fields": SCHEMA_FIELD_SCHEMA,
}
