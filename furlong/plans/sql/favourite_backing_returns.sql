-- Daily profit of backing each race favourite at starting price, stake 2.
WITH r0 AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM race_results
),
r AS (
  SELECT * FROM r0
  QUALIFY row_number() OVER (PARTITION BY date, time, city, horse
                             ORDER BY ingest_seq DESC, result_id DESC) = 1
),
priced AS (
  SELECT *, CASE
    WHEN odds IS NULL THEN NULL
    WHEN lower(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')) = 'evens' THEN 1.0
    WHEN regexp_extract(odds, '^\s*(\S+)', 1) = '-' THEN 1000.0
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+/\d+$')
      THEN split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 1)::DOUBLE
         / nullif(split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 2)::DOUBLE, 0)
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+$')
      THEN regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')::DOUBLE
    ELSE NULL END AS price FROM r
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY date, time, city ORDER BY price, horse)::INT AS started,
         count(*) OVER (PARTITION BY date, time, city)::INT AS field
  FROM priced WHERE price < 1000
)
SELECT date, count(*)::BIGINT AS races,
       sum(CASE WHEN (coalesce(trim(finished) IN ('1', '1.0'), false)) THEN 1 ELSE 0 END)::BIGINT AS wins,
       printf('%.2f', sum(CASE WHEN (coalesce(trim(finished) IN ('1', '1.0'), false)) THEN 2 * price WHEN (trim(finished) IS NULL OR trim(finished) = 'NR') THEN 0 ELSE -2 END))::DOUBLE AS profit
FROM ranked WHERE started = 1
GROUP BY date
