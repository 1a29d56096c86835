"""Independent DuckDB statements of the run-history jobs."""

from __future__ import annotations

from estatelens.plans.marts_sql import COHORT_SQL, KEPT_SQL, STAGED_SQL, rule_label

# Both raw feeds with their feed name and the run date named by the chunk file.
_ROWS = """
rows AS (
  SELECT *, 'rent' AS listing_type,
         TRY_CAST(strptime(regexp_extract(source_file, '_listings([0-9]{8})', 1), '%Y%m%d') AS DATE) AS run_date
  FROM rent_listings_raw
  UNION ALL
  SELECT *, 'sale' AS listing_type,
         TRY_CAST(strptime(regexp_extract(source_file, '_listings([0-9]{8})', 1), '%Y%m%d') AS DATE) AS run_date
  FROM sale_listings_raw
)"""

_COLS16 = ("location, status, bedrooms, bathrooms, toilets, property_type, is_furnished, is_serviced, is_shared, "
           "total_area, covered_area, price, currency, listing_url, source_file, scraped_at")

LISTING_COUNTS_BY_RUN_SQL = f"""WITH {_ROWS}
SELECT listing_type, run_date, COUNT(*) AS rows, COUNT(DISTINCT listing_url) AS distinct_urls,
       COUNT(*) FILTER (WHERE listing_url IS NULL) AS null_urls
FROM rows GROUP BY listing_type, run_date"""

LISTING_LIFESPAN_SQL = f"""WITH {_ROWS}
SELECT listing_url,
       CASE WHEN MIN(listing_type) <> MAX(listing_type) THEN 'mixed' ELSE MIN(listing_type) END AS listing_type,
       MIN(scraped_at) AS first_seen, MAX(scraped_at) AS last_seen,
       COUNT(DISTINCT run_date) AS runs_seen, COUNT(*) AS rows
FROM rows WHERE listing_url IS NOT NULL GROUP BY listing_url"""

LATE_ARRIVING_ROWS_SQL = f"""WITH {_ROWS}
SELECT listing_type, run_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE scraped_at < CAST(run_date AS TIMESTAMP)) AS late_rows,
       MIN(scraped_at) FILTER (WHERE scraped_at < CAST(run_date AS TIMESTAMP)) AS earliest_scraped_at
FROM rows GROUP BY listing_type, run_date"""

EXACT_DUPLICATE_ROWS_SQL = f"""WITH {_ROWS},
copies AS (SELECT listing_type, {_COLS16}, COUNT(*) AS n FROM rows GROUP BY ALL)
SELECT listing_type, source_file, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_copies
FROM copies GROUP BY listing_type, source_file"""

NEW_AND_REMOVED_LISTINGS_SQL = f"""WITH {_ROWS},
runs AS (
  SELECT listing_type, run_date, ROW_NUMBER() OVER (PARTITION BY listing_type ORDER BY run_date) AS run_no
  FROM (SELECT DISTINCT listing_type, run_date FROM rows)
),
present AS (
  SELECT DISTINCT r.listing_type, r.listing_url, u.run_no
  FROM rows r JOIN runs u ON u.listing_type = r.listing_type AND u.run_date IS NOT DISTINCT FROM r.run_date
  WHERE r.listing_url IS NOT NULL
)
SELECT u.listing_type, u.run_date,
       (SELECT COUNT(*) FROM present p WHERE p.listing_type = u.listing_type AND p.run_no = u.run_no) AS listings,
       (SELECT COUNT(*) FROM present p WHERE p.listing_type = u.listing_type AND p.run_no = u.run_no
          AND NOT EXISTS (SELECT 1 FROM present q WHERE q.listing_type = p.listing_type
                          AND q.listing_url = p.listing_url AND q.run_no = u.run_no - 1)) AS new_listings,
       (SELECT COUNT(*) FROM present q WHERE q.listing_type = u.listing_type AND q.run_no = u.run_no - 1
          AND NOT EXISTS (SELECT 1 FROM present p WHERE p.listing_type = q.listing_type
                          AND p.listing_url = q.listing_url AND p.run_no = u.run_no)) AS removed_listings
FROM runs u"""

LISTING_PRICE_CHANGES_SQL = f"""WITH {_ROWS},
observed AS (
  SELECT DISTINCT listing_type, {_COLS16} FROM rows
  WHERE listing_url IS NOT NULL AND regexp_matches(price, '^-?[0-9]+(\\.[0-9]+)?$')
),
ordered AS (
  SELECT listing_url, listing_type, CAST(price AS DOUBLE) AS price, scraped_at,
         LAG(CAST(price AS DOUBLE)) OVER w AS previous_price, LAG(scraped_at) OVER w AS previous_scraped_at
  FROM observed
  WINDOW w AS (PARTITION BY listing_url ORDER BY scraped_at, CAST(price AS DOUBLE))
)
SELECT listing_url, listing_type, previous_price, price, previous_scraped_at, scraped_at,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price * 100 END AS change_pct
FROM ordered WHERE previous_price IS NOT NULL AND previous_price <> price"""

_TREND_FEEDS = """
raw_feeds AS (
  SELECT *, 'rent' AS listing_type FROM rent_listings_raw
  UNION ALL
  SELECT *, 'sale' AS listing_type FROM sale_listings_raw
)"""

PRICE_TREND_BY_LGA_SQL = f"""WITH {_TREND_FEEDS}, {KEPT_SQL}, {STAGED_SQL}, {COHORT_SQL},
dated AS (
  SELECT *, TRY_CAST(strptime(regexp_extract(source_file, '_listings([0-9]{{8}})', 1), '%Y%m%d') AS DATE)
         AS run_date FROM cohort
),
metrics AS (
  SELECT run_date, lga, property_type, listing_type, AVG(price) AS avg_price, COUNT(*) AS listing_count
  FROM dated GROUP BY ALL
)
SELECT run_date, lga,
  CAST(ROUND(CAST(CAST(AVG(avg_price) FILTER (WHERE listing_type = 'rent') AS VARCHAR) AS DECIMAL(38,18)), 2)
       AS DOUBLE) AS avg_rent_price,
  CAST(ROUND(CAST(CAST(AVG(avg_price) FILTER (WHERE listing_type = 'sale') AS VARCHAR) AS DECIMAL(38,18)), 2)
       AS DOUBLE) AS avg_sale_price,
  CAST(SUM(listing_count) AS BIGINT) AS num_listings
FROM metrics GROUP BY run_date, lga"""

# The newest observation per URL, over all rows at once.
LATEST_LISTING_PER_URL_SQL = f"""WITH {_ROWS}
SELECT listing_url,
       arg_max(listing_type, (scraped_at, source_file, location, status, bedrooms, bathrooms, toilets, property_type,
               is_furnished, is_serviced, is_shared, total_area, covered_area, price, currency, listing_type))
         AS listing_type
FROM rows WHERE listing_url IS NOT NULL GROUP BY listing_url"""

DAYS_ON_MARKET_BY_TYPE_SQL = f"""WITH {_ROWS},
listings AS (
  SELECT listing_type, listing_url, date_diff('day', MIN(scraped_at)::DATE, MAX(scraped_at)::DATE) AS days
  FROM rows WHERE listing_url IS NOT NULL GROUP BY ALL
),
newest AS (
  SELECT listing_type, listing_url, property_type FROM rows WHERE listing_url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_type, listing_url
                             ORDER BY scraped_at DESC, property_type DESC NULLS LAST) = 1
)
SELECT listing_type, property_type, COUNT(*) AS listings, AVG(days) AS mean_days, MIN(days) AS min_days,
       quantile_cont(days, 0.25) AS p25_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS p75_days, quantile_cont(days, 0.9) AS p90_days, MAX(days) AS max_days
FROM listings JOIN newest USING (listing_type, listing_url) GROUP BY listing_type, property_type"""

PRICE_CUT_RATES_BY_LGA_SQL = f"""WITH {_ROWS},
observed AS (
  SELECT listing_type, listing_url, run_date, location, price::DOUBLE AS price FROM rows
  WHERE listing_url IS NOT NULL AND run_date IS NOT NULL AND regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?')
  QUALIFY row_number() OVER (PARTITION BY listing_type, listing_url, run_date
                             ORDER BY scraped_at DESC, price::DOUBLE, location NULLS FIRST) = 1
),
compared AS (
  SELECT *, lag(price) OVER (PARTITION BY listing_type, listing_url ORDER BY run_date) AS before FROM observed
),
labelled AS (SELECT *, {rule_label('lga')} AS lga FROM compared WHERE before IS NOT NULL)
SELECT run_date, listing_type, lga, COUNT(*) AS compared_listings,
       AVG((price < before)::INT) AS cut_share, AVG((price > before)::INT) AS rise_share
FROM labelled GROUP BY run_date, listing_type, lga"""

LISTING_HISTORY_SQL = """
WITH landed AS (
  SELECT 'rent' AS listing_type, * FROM rent_listings_raw UNION ALL SELECT 'sale', * FROM sale_listings_raw
),
ranked AS (
  SELECT *, TRY_STRPTIME(regexp_extract(source_file, '_listings([0-9]{8})', 1), '%Y%m%d')::DATE AS run_date,
         ROW_NUMBER() OVER (
           PARTITION BY listing_type, listing_url, regexp_extract(source_file, '_listings([0-9]{8})', 1)
           ORDER BY scraped_at DESC, source_file DESC, location DESC NULLS LAST, status DESC NULLS LAST,
                    bedrooms DESC NULLS LAST, bathrooms DESC NULLS LAST, toilets DESC NULLS LAST,
                    property_type DESC NULLS LAST, is_furnished DESC NULLS LAST, is_serviced DESC NULLS LAST,
                    is_shared DESC NULLS LAST, total_area DESC NULLS LAST, covered_area DESC NULLS LAST,
                    price DESC NULLS LAST, currency DESC NULLS LAST) AS place
  FROM landed WHERE listing_url IS NOT NULL
),
seen AS (
  SELECT *, ROW(location, status, bedrooms, bathrooms, toilets, property_type, is_furnished, is_serviced, is_shared,
                total_area, covered_area, price, currency) AS said
  FROM ranked WHERE place = 1 AND run_date IS NOT NULL
),
compared AS (
  SELECT *, LAG(run_date) OVER runs IS NULL OR LAG(said) OVER runs IS DISTINCT FROM said AS opens
  FROM seen WINDOW runs AS (PARTITION BY listing_type, listing_url ORDER BY run_date)
)
SELECT listing_type, listing_url, CAST(ROW_NUMBER() OVER versions AS INTEGER) AS version,
       location, status, bedrooms, bathrooms, toilets, property_type, is_furnished, is_serviced, is_shared,
       total_area, covered_area, price, currency, run_date AS valid_from, LEAD(run_date) OVER versions AS valid_to
FROM compared WHERE opens WINDOW versions AS (PARTITION BY listing_type, listing_url ORDER BY run_date)
"""

_UNSIGNED = "'[0-9]+(\\.[0-9]+)?'"

REPEAT_LISTING_PRICE_INDEX_SQL = f"""WITH {_ROWS},
seen AS (
  SELECT listing_type, listing_url, run_date, price::DOUBLE AS price, currency FROM rows
  WHERE listing_url IS NOT NULL AND run_date IS NOT NULL
    AND CASE WHEN regexp_full_match(price, {_UNSIGNED}) THEN price::DOUBLE > 0 END
  QUALIFY row_number() OVER (PARTITION BY listing_type, listing_url, run_date
                             ORDER BY scraped_at DESC, price::DOUBLE, currency NULLS FIRST) = 1
),
runs AS (
  SELECT listing_type, run_date, lag(run_date) OVER (PARTITION BY listing_type ORDER BY run_date) AS previous
  FROM (SELECT DISTINCT listing_type, run_date FROM seen)
),
steps AS (
  SELECT r.listing_type, r.run_date, COUNT(b.price) AS matched_listings,
         COALESCE(AVG(CASE WHEN b.price IS NOT NULL THEN ln(s.price / b.price) END), 0) AS step
  FROM runs r JOIN seen s USING (listing_type, run_date)
  LEFT JOIN seen b ON b.listing_type = r.listing_type AND b.run_date = r.previous AND b.listing_url = s.listing_url
    AND b.currency IS NOT DISTINCT FROM s.currency AND greatest(s.price, b.price) <= 10 * least(s.price, b.price)
  GROUP BY ALL
)
SELECT listing_type, run_date, matched_listings,
       100 * exp(SUM(step) OVER (PARTITION BY listing_type ORDER BY run_date)) AS price_index FROM steps"""

PRICE_UNIT_REPAIRS_SQL = f"""WITH {_ROWS},
valued AS (
  SELECT *, replace(price, ',', '')::DOUBLE AS value FROM rows
  WHERE CASE WHEN regexp_full_match(replace(price, ',', ''), {_UNSIGNED}) THEN replace(price, ',', '')::DOUBLE > 0 END
),
usual AS (
  SELECT listing_type, listing_url, currency, median(value) AS usual_price
  FROM (SELECT DISTINCT * FROM valued) WHERE listing_url IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 3
),
judged AS (
  SELECT v.*, u.usual_price, COALESCE(round(log10(u.usual_price / v.value) / 3), 0) AS thousands
  FROM valued v LEFT JOIN usual u ON u.listing_type = v.listing_type AND u.listing_url = v.listing_url
    AND u.currency IS NOT DISTINCT FROM v.currency
)
SELECT listing_type, listing_url, source_file, scraped_at, currency, price, usual_price,
       value * pow(1000, thousands) AS repaired_price
FROM judged WHERE contains(price, ',') OR thousands <> 0"""

UNNAMED_LISTING_MATCHES_SQL = f"""WITH {_ROWS},
valued AS (
  SELECT *, CASE WHEN regexp_full_match(price, {_UNSIGNED}) THEN price::DOUBLE END AS value FROM rows
),
unnamed AS (SELECT *, row_number() OVER () AS id FROM valued WHERE listing_url IS NULL),
matched AS (
  SELECT u.id, COUNT(DISTINCT o.listing_url) AS candidates, MIN(o.listing_url) AS url
  FROM unnamed u JOIN valued o ON o.listing_url IS NOT NULL AND o.listing_type = u.listing_type
    AND o.location = u.location AND o.property_type = u.property_type AND o.bedrooms = u.bedrooms
    AND o.currency = u.currency AND 10 * abs(u.value - o.value) <= o.value
  WHERE u.location <> 'N/A' GROUP BY u.id
)
SELECT listing_type, source_file, scraped_at, location, property_type, bedrooms, price, currency,
       COALESCE(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN url END AS matched_url
FROM unnamed LEFT JOIN matched USING (id)"""
