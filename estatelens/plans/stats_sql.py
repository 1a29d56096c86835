"""Independent DuckDB statements of the exact price-distribution jobs."""

from __future__ import annotations

from estatelens.plans.marts_sql import COHORT_PREFIX, RESIDENTIAL_COHORT_SQL

_COHORT = "cohort AS (" + RESIDENTIAL_COHORT_SQL + ")"

MEDIAN_PRICE_BY_GROUP_SQL = f"""WITH {_COHORT}
SELECT lga, property_type, listing_type, quantile_cont(price, 0.5) AS median_price, COUNT(*) AS listing_count
FROM cohort GROUP BY lga, property_type, listing_type"""

AVG_MEDIAN_PRICE_BY_TYPE_SQL = f"""WITH {_COHORT},
medians AS (SELECT lga, property_type, listing_type, quantile_cont(price, 0.5) AS median_price
            FROM cohort GROUP BY lga, property_type, listing_type)
SELECT property_type, AVG(median_price) AS avg_median_price, COUNT(*) AS num_groups
FROM medians GROUP BY property_type"""

PRICE_DECILES_BY_LGA_SQL = f"""WITH {_COHORT},
per_group AS (
  SELECT lga, listing_type, COUNT(*) AS rows,
         quantile_cont(price, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS qs
  FROM cohort GROUP BY lga, listing_type
)
SELECT lga, listing_type, CAST(d AS INTEGER) AS decile, qs[d] AS price, rows
FROM per_group, range(1, 10) t(d)"""

PRICE_ANOMALY_FLAGS_SQL = f"""WITH {_COHORT},
logged AS (SELECT *, ln(price) AS l FROM cohort),
med AS (SELECT lga, property_type, listing_type, quantile_cont(l, 0.5) AS m, COUNT(*) AS rows
        FROM logged GROUP BY ALL),
mad AS (SELECT g.lga, g.property_type, g.listing_type, quantile_cont(abs(g.l - med.m), 0.5) AS mad
        FROM logged g JOIN med USING (lga, property_type, listing_type) GROUP BY ALL),
scored AS (
  SELECT g.*, (g.l - med.m) / (1.4826 * mad.mad) AS robust_z
  FROM logged g JOIN med USING (lga, property_type, listing_type) JOIN mad USING (lga, property_type, listing_type)
  WHERE med.rows >= 10 AND mad.mad > 0
)
SELECT location, lga, status, bedrooms, bathrooms, toilets, property_type, is_furnished, is_serviced, is_shared,
       total_area, covered_area, price, currency, listing_type, robust_z
FROM scored WHERE abs(robust_z) > 3.5"""

SALE_LISTING_YIELDS_SQL = f"""{COHORT_PREFIX},
latest AS (
  SELECT c.*, regexp_extract(source_file, '_listings([0-9]{{8}})', 1) = (
           SELECT MAX(regexp_extract(r.source_file, '_listings([0-9]{{8}})', 1)) FROM raw_feeds r
           WHERE r.listing_type = c.listing_type) AS is_latest
  FROM cohort c
),
rents AS (
  SELECT lga, property_type, bedrooms, COUNT(*) AS comparable_rents, quantile_cont(price, 0.5) AS median_rent
  FROM latest WHERE is_latest AND listing_type = 'rent' GROUP BY ALL
),
homes AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_url
                               ORDER BY scraped_at DESC, price, lga, property_type, bedrooms) AS place
  FROM latest WHERE is_latest AND listing_type = 'sale' AND listing_url IS NOT NULL
)
SELECT listing_url, lga, property_type, bedrooms, price, COALESCE(comparable_rents, 0) AS comparable_rents,
       median_rent, median_rent / price * 100 AS gross_yield_pct
FROM homes LEFT JOIN rents USING (lga, property_type, bedrooms) WHERE place = 1"""
