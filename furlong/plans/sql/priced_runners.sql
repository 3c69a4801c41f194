-- Priced runners of results and latest exchange quotes.
WITH r0 AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM race_results
),
r AS (
  SELECT * FROM r0
  QUALIFY row_number() OVER (PARTITION BY date, time, city, horse
                             ORDER BY ingest_seq DESC, result_id DESC) = 1
), x AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM exchange_quotes
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY ingest_seq DESC, quote_id DESC) = 1
)
SELECT 'results' AS source, NULL::VARCHAR AS snapshot, date, time, city, horse, price
FROM (SELECT *, CASE
    WHEN odds IS NULL THEN NULL
    WHEN lower(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')) = 'evens' THEN 1.0
    WHEN regexp_extract(odds, '^\s*(\S+)', 1) = '-' THEN 1000.0
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+/\d+$')
      THEN split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 1)::DOUBLE
         / nullif(split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 2)::DOUBLE, 0)
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+$')
      THEN regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')::DOUBLE
    ELSE NULL END AS price FROM r) WHERE price < 1000
UNION ALL
SELECT 'exchange', snapshot, date, time, city, horse, betfair_back FROM x WHERE betfair_back < 999
