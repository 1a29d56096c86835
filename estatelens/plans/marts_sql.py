"""Independent DuckDB statements of what the reporting jobs return.

They read the stored tables as views named after them (``rent_listings_raw``,
``sale_listings_raw``, ``area_rules``) and restate each rule in SQL without
sharing code with the Spark jobs, so tests can compare the two. Rounding to
2 places goes through a decimal of the value's shortest text, which rounds
halves away from zero the way Spark does.
"""

from __future__ import annotations

_NUMBER = r"'^-?[0-9]+(\.[0-9]+)?$'"


def _bad(expr: str) -> str:
    return f"({expr} IS NOT NULL AND NOT regexp_matches({expr}, {_NUMBER}))"


def _area(col: str) -> str:
    return f"split_part(replace({col}, ',', ''), ' ', 1)"


_BAD_ANY = " OR ".join(
    [_bad("bedrooms"), _bad("bathrooms"), _bad("toilets"), _bad(_area("total_area")), _bad(_area("covered_area")),
     _bad("price")])


def rule_label(rule_set: str, text: str = "location") -> str:
    return (f"(SELECT r.label FROM area_rules r WHERE r.rule_set = '{rule_set}' "
            f"AND contains(lower({text}), r.keyword) ORDER BY r.priority LIMIT 1)")


def _round2(expr: str) -> str:
    return f"CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


# Both raw feeds with their feed name.
RAW_FEEDS_SQL = """
raw_feeds AS (
  SELECT *, 'rent' AS listing_type FROM rent_listings_raw
  UNION ALL
  SELECT *, 'sale' AS listing_type FROM sale_listings_raw
)"""

# Rows kept by the staging filters, before the number check.
KEPT_SQL = """
kept AS (
  SELECT * FROM raw_feeds
  WHERE price IS NOT NULL AND NOT contains(price, 'N/A')
    AND contains(lower(location), 'lagos')
    AND property_type IS NOT NULL AND NOT contains(lower(property_type), 'land')
)"""

STAGED_SQL = f"""
staged AS (
  SELECT location,
         {rule_label('lga')} AS lga,
         status,
         TRY_CAST(regexp_extract(bedrooms, '^(-?[0-9]+)', 1) AS BIGINT) AS bedrooms,
         TRY_CAST(regexp_extract(bathrooms, '^(-?[0-9]+)', 1) AS BIGINT) AS bathrooms,
         TRY_CAST(regexp_extract(toilets, '^(-?[0-9]+)', 1) AS BIGINT) AS toilets,
         property_type, is_furnished, is_serviced, is_shared,
         TRY_CAST({_area('total_area')} AS DOUBLE) AS total_area,
         TRY_CAST({_area('covered_area')} AS DOUBLE) AS covered_area,
         TRY_CAST(price AS DOUBLE) AS price,
         currency, listing_type, source_file, listing_url, scraped_at
  FROM kept
  WHERE NOT ({_BAD_ANY})
)"""

COHORT_SQL = """
cohort AS (
  SELECT * FROM staged
  WHERE property_type IN ('Self Contain (Single Rooms)', 'Flat / Apartment', 'Mini Flat (Room and Parlour)',
                          'Semi-detached Duplex', 'Detached Bungalow', 'Semi-detached Bungalow',
                          'Detached Duplex', 'House', 'Terraced Duplex', 'Terraced Bungalow')
    AND ((listing_type = 'rent' AND price BETWEEN 100000 AND 150000000)
      OR (listing_type = 'sale' AND price BETWEEN 100000 AND 50000000000))
    AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND toilets IS NOT NULL AND lga IS NOT NULL
    AND bedrooms < 4 AND lga NOT IN ('Mushin', 'Apapa')
)"""

COHORT_PREFIX = "WITH " + ",".join([RAW_FEEDS_SQL, KEPT_SQL, STAGED_SQL, COHORT_SQL])
_STAGED_PREFIX = "WITH " + ",".join([RAW_FEEDS_SQL, KEPT_SQL, STAGED_SQL])

_STAGED_COLUMNS = ("location, lga, status, bedrooms, bathrooms, toilets, property_type, is_furnished, "
                   "is_serviced, is_shared, total_area, covered_area, price, currency, listing_type")

STAGE_RENT_LISTINGS_SQL = f"{_STAGED_PREFIX}\nSELECT {_STAGED_COLUMNS} FROM staged WHERE listing_type = 'rent'"

STAGE_SALE_LISTINGS_SQL = f"{_STAGED_PREFIX}\nSELECT {_STAGED_COLUMNS} FROM staged WHERE listing_type = 'sale'"

RESIDENTIAL_COHORT_SQL = f"{COHORT_PREFIX}\nSELECT {_STAGED_COLUMNS} FROM cohort"

NUMERIC_CAST_QUARANTINE_SQL = f"""WITH {RAW_FEEDS_SQL}, {KEPT_SQL}
SELECT location, status, bedrooms, bathrooms, toilets, property_type, is_furnished, is_serviced, is_shared,
       total_area, covered_area, price, currency, listing_type, source_file,
       list_filter([CASE WHEN {_bad('bedrooms')} THEN 'bedrooms' END,
                    CASE WHEN {_bad('bathrooms')} THEN 'bathrooms' END,
                    CASE WHEN {_bad('toilets')} THEN 'toilets' END,
                    CASE WHEN {_bad(_area('total_area'))} THEN 'total_area' END,
                    CASE WHEN {_bad(_area('covered_area'))} THEN 'covered_area' END,
                    CASE WHEN {_bad('price')} THEN 'price' END], lambda x: x IS NOT NULL) AS bad_columns
FROM kept WHERE {_BAD_ANY}"""

PROPERTY_METRICS_SQL = f"""{COHORT_PREFIX}
SELECT lga, property_type, listing_type, AVG(price) AS avg_price, COUNT(*) AS listing_count
FROM cohort GROUP BY lga, property_type, listing_type"""

DISTINCT_PROPERTY_METRICS_SQL = PROPERTY_METRICS_SQL

BEDROOM_METRICS_SQL = f"""{COHORT_PREFIX}
SELECT lga, bedrooms, listing_type, AVG(price) AS avg_price, COUNT(*) AS listing_count
FROM cohort GROUP BY lga, bedrooms, listing_type"""


def _side_by_side(keys: str, metric_keys: str) -> str:
    return f"""{COHORT_PREFIX},
metrics AS (
  SELECT {metric_keys}, listing_type, AVG(price) AS avg_price, COUNT(*) AS listing_count
  FROM cohort GROUP BY {metric_keys}, listing_type
)
SELECT {keys},
       {_round2("AVG(CASE WHEN listing_type = 'rent' THEN avg_price END)")} AS avg_rent_price,
       {_round2("AVG(CASE WHEN listing_type = 'sale' THEN avg_price END)")} AS avg_sale_price,
       CAST(SUM(listing_count) AS BIGINT) AS num_listings
FROM metrics GROUP BY {keys}"""


NEIGHBORHOOD_PRICE_ANALYSIS_SQL = _side_by_side("lga", "lga, property_type")

PROPERTY_TYPE_PRICE_ANALYSIS_SQL = _side_by_side("property_type", "lga, property_type")

BEDROOM_PRICE_ANALYSIS_SQL = _side_by_side("lga, bedrooms", "lga, bedrooms") + "\nORDER BY bedrooms"

TOTAL_LISTINGS_BY_BEDROOMS_SQL = f"""{COHORT_PREFIX}
SELECT bedrooms, COUNT(*) AS total_listings FROM cohort GROUP BY bedrooms"""


def _location_labels(rule_set: str, out_col: str) -> str:
    return f"""WITH locs AS (
  SELECT location FROM rent_listings_raw UNION ALL SELECT location FROM sale_listings_raw
), counted AS (SELECT location, COUNT(*) AS n FROM locs GROUP BY location)
SELECT location, {rule_label(rule_set)} AS {out_col}, n AS rows FROM counted"""


CLASSIFY_LGA_SQL = _location_labels("lga", "lga")

CLASSIFY_NEIGHBORHOOD_SQL = _location_labels("neighborhood", "neighborhood")

NEIGHBORHOOD_LISTING_PRICES_SQL = f"""{COHORT_PREFIX},
labelled AS (SELECT {rule_label('neighborhood')} AS neighborhood, listing_type, price FROM cohort)
SELECT neighborhood, listing_type, AVG(price) AS avg_price, COUNT(*) AS listing_count
FROM labelled GROUP BY neighborhood, listing_type"""

UNMATCHED_LOCATIONS_SQL = f"""{_STAGED_PREFIX},
keyed AS (
  SELECT regexp_replace(regexp_replace(lower(location), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'),
                        '[\\s\\p{{Z}}]+', ' ', 'g') AS location_key, listing_type
  FROM staged WHERE lga IS NULL
)
SELECT location_key, COUNT(*) AS rows, COUNT(*) FILTER (WHERE listing_type = 'rent') AS rent_rows
FROM keyed GROUP BY location_key"""

OUT_OF_BAND_LISTINGS_SQL = f"""{_STAGED_PREFIX},
rejected AS (
  SELECT listing_type, currency, price,
         CASE WHEN price < 100000 THEN 'below' ELSE 'above' END AS side
  FROM staged
  WHERE property_type IN ('Self Contain (Single Rooms)', 'Flat / Apartment', 'Mini Flat (Room and Parlour)',
                          'Semi-detached Duplex', 'Detached Bungalow', 'Semi-detached Bungalow',
                          'Detached Duplex', 'House', 'Terraced Duplex', 'Terraced Bungalow')
    AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND toilets IS NOT NULL AND lga IS NOT NULL
    AND NOT ((listing_type = 'rent' AND price BETWEEN 100000 AND 150000000)
          OR (listing_type = 'sale' AND price BETWEEN 100000 AND 50000000000))
)
SELECT listing_type, currency, side, COUNT(*) AS rows, MIN(price) AS min_price, MAX(price) AS max_price
FROM rejected GROUP BY listing_type, currency, side"""

RENT_SALE_YIELD_BY_LGA_SQL = f"""{COHORT_PREFIX},
per_lga AS (
  SELECT lga,
         AVG(price) FILTER (WHERE listing_type = 'rent') AS mean_rent,
         AVG(price) FILTER (WHERE listing_type = 'sale') AS mean_sale,
         COUNT(*) FILTER (WHERE listing_type = 'rent') AS rent_rows,
         COUNT(*) FILTER (WHERE listing_type = 'sale') AS sale_rows
  FROM cohort GROUP BY lga
)
SELECT lga, mean_rent, mean_sale, mean_rent / mean_sale * 100 AS gross_yield_pct, rent_rows, sale_rows
FROM per_lga WHERE rent_rows > 0 AND sale_rows > 0"""

PRICE_PER_SQM_BY_LGA_SQL = f"""{COHORT_PREFIX}
SELECT lga, listing_type, AVG(price / covered_area) AS mean_price_per_sqm, COUNT(*) AS rows
FROM cohort WHERE covered_area IS NOT NULL AND covered_area > 0 GROUP BY lga, listing_type"""

FURNISHED_PREMIUM_BY_LGA_SQL = f"""{COHORT_PREFIX},
per_lga AS (
  SELECT lga,
         AVG(price) FILTER (WHERE is_furnished = 'yes') AS furnished_mean,
         AVG(price) FILTER (WHERE is_furnished IS DISTINCT FROM 'yes') AS unfurnished_mean,
         COUNT(*) FILTER (WHERE is_furnished = 'yes') AS furnished_rows,
         COUNT(*) FILTER (WHERE is_furnished IS DISTINCT FROM 'yes') AS unfurnished_rows
  FROM cohort WHERE listing_type = 'rent' GROUP BY lga
)
SELECT *, (furnished_mean / unfurnished_mean - 1) * 100 AS premium_pct FROM per_lga"""

TOP_PROPERTY_TYPES_BY_LGA_SQL = f"""{COHORT_PREFIX},
counts AS (SELECT lga, property_type, COUNT(*) AS listings FROM cohort GROUP BY lga, property_type),
ranked AS (
  SELECT lga, CAST(ROW_NUMBER() OVER (PARTITION BY lga ORDER BY listings DESC, property_type COLLATE C ASC)
                   AS INTEGER) AS rank, property_type, listings
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 3"""

_FUNNEL_FLAGS = f"""{RAW_FEEDS_SQL},
flags AS (
  SELECT listing_type, currency,
         (price IS NOT NULL AND NOT contains(price, 'N/A')) AS s2,
         coalesce(contains(lower(location), 'lagos'), false) AS c3,
         (property_type IS NOT NULL AND NOT contains(lower(property_type), 'land')) AS c4,
         NOT coalesce({_BAD_ANY}, false) AS c5,
         coalesce(property_type IN ('Self Contain (Single Rooms)', 'Flat / Apartment',
                  'Mini Flat (Room and Parlour)', 'Semi-detached Duplex', 'Detached Bungalow',
                  'Semi-detached Bungalow', 'Detached Duplex', 'House', 'Terraced Duplex',
                  'Terraced Bungalow'), false) AS c6,
         TRY_CAST(CASE WHEN regexp_matches(price, {_NUMBER}) THEN price END AS DOUBLE) AS p,
         TRY_CAST(CASE WHEN regexp_matches(bedrooms, {_NUMBER}) THEN regexp_extract(bedrooms, '^(-?[0-9]+)', 1) END
                  AS BIGINT) AS bed,
         (bedrooms IS NOT NULL AND regexp_matches(bedrooms, {_NUMBER})) AS bed_ok,
         (bathrooms IS NOT NULL AND regexp_matches(bathrooms, {_NUMBER})) AS bath_ok,
         (toilets IS NOT NULL AND regexp_matches(toilets, {_NUMBER})) AS toil_ok,
         {rule_label('lga')} AS lga
  FROM raw_feeds
),
steps AS (
  SELECT listing_type, currency, s2,
         s2 AND c3 AS s3,
         s2 AND c3 AND c4 AS s4,
         s2 AND c3 AND c4 AND c5 AS s5,
         s2 AND c3 AND c4 AND c5 AND c6 AS s6,
         s2 AND c3 AND c4 AND c5 AND c6 AND coalesce(
           (listing_type = 'rent' AND p BETWEEN 100000 AND 150000000)
           OR (listing_type = 'sale' AND p BETWEEN 100000 AND 50000000000), false) AS s7,
         bed_ok AND bath_ok AND toil_ok AND lga IS NOT NULL AS c8,
         coalesce(bed < 4 AND lga NOT IN ('Mushin', 'Apapa'), false) AS c9
  FROM flags
)"""

FILTER_FUNNEL_COUNTS_SQL = f"""WITH {_FUNNEL_FLAGS},
counts AS (
  SELECT listing_type, COUNT(*) AS n1, COUNT(*) FILTER (WHERE s2) AS n2, COUNT(*) FILTER (WHERE s3) AS n3,
         COUNT(*) FILTER (WHERE s4) AS n4, COUNT(*) FILTER (WHERE s5) AS n5, COUNT(*) FILTER (WHERE s6) AS n6,
         COUNT(*) FILTER (WHERE s7) AS n7, COUNT(*) FILTER (WHERE s7 AND c8) AS n8,
         COUNT(*) FILTER (WHERE s7 AND c8 AND c9) AS n9
  FROM steps GROUP BY listing_type
)
SELECT listing_type, CAST(step_no AS INTEGER) AS step_no, step, CAST(rows_remaining AS BIGINT) AS rows_remaining
FROM counts, LATERAL (VALUES (1, 'read', n1), (2, 'priced', n2), (3, 'in_city', n3), (4, 'not_land', n4),
                             (5, 'numbers_valid', n5), (6, 'residential', n6), (7, 'price_band', n7),
                             (8, 'complete', n8), (9, 'in_scope', n9)) AS v(step_no, step, rows_remaining)"""

CURRENCY_MIX_BY_FEED_SQL = f"""WITH {_FUNNEL_FLAGS}
SELECT listing_type, currency, COUNT(*) AS rows, COUNT(*) FILTER (WHERE s7 AND c8 AND c9) AS cohort_rows
FROM steps GROUP BY listing_type, currency"""


def _profile(table: str, feed: str) -> str:
    checks = {
        "location": "false", "status": "false", "property_type": "false",
        "bedrooms": "NOT regexp_matches(bedrooms, '^-?[0-9]+$')",
        "bathrooms": "NOT regexp_matches(bathrooms, '^-?[0-9]+$')",
        "toilets": "NOT regexp_matches(toilets, '^-?[0-9]+$')",
        "price": "NOT (regexp_matches(price, '^[0-9]+(\\.[0-9]+)?$') OR contains(price, 'N/A'))",
        "total_area": f"NOT regexp_matches({_area('total_area')}, {_NUMBER})",
        "covered_area": f"NOT regexp_matches({_area('covered_area')}, {_NUMBER})",
        "is_furnished": "is_furnished <> 'yes'", "is_serviced": "is_serviced <> 'yes'",
        "is_shared": "is_shared <> 'yes'",
        "currency": "NOT (regexp_matches(currency, '^[A-Z]{3}$') OR currency = 'N/A')",
    }
    parts = []
    for col, bad in checks.items():
        parts.append(f"""SELECT '{feed}' AS listing_type, '{col}' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE {col} IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {bad}) AS bad_values FROM {table}""")
    return "\nUNION ALL\n".join(parts)


RAW_VALUE_PROFILE_SQL = _profile("rent_listings_raw", "rent") + "\nUNION ALL\n" + _profile("sale_listings_raw",
                                                                                        "sale")

DISTRICT_RULE_COVERAGE_SQL = """
WITH rules AS (SELECT DISTINCT priority, keyword, label FROM area_rules WHERE rule_set = 'lga'),
locs AS (
  SELECT location, COUNT(*) AS n FROM (
    SELECT location FROM rent_listings_raw UNION ALL SELECT location FROM sale_listings_raw) GROUP BY location
),
hits AS (
  SELECT l.location, l.n, r.priority FROM locs l JOIN rules r ON contains(lower(l.location), r.keyword)
),
firsts AS (SELECT location, MIN(priority) AS first FROM hits GROUP BY location),
per_rule AS (
  SELECT h.priority,
         COUNT(*) FILTER (WHERE h.priority = f.first) AS locations_labelled,
         SUM(CASE WHEN h.priority = f.first THEN h.n ELSE 0 END) AS rows_labelled,
         SUM(CASE WHEN h.priority <> f.first THEN h.n ELSE 0 END) AS rows_shadowed
  FROM hits h JOIN firsts f USING (location) GROUP BY h.priority
)
SELECT r.priority, r.keyword, r.label,
       CAST(coalesce(p.locations_labelled, 0) AS BIGINT) AS locations_labelled,
       CAST(coalesce(p.rows_labelled, 0) AS BIGINT) AS rows_labelled,
       CAST(coalesce(p.rows_shadowed, 0) AS BIGINT) AS rows_shadowed
FROM rules r LEFT JOIN per_rule p USING (priority)"""
