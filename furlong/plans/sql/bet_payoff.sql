-- Payoffs at stakes 2, 4 and 8 at starting price + 1.
WITH r0 AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM race_results
),
r AS (
  SELECT * FROM r0
  QUALIFY row_number() OVER (PARTITION BY date, time, city, horse
                             ORDER BY ingest_seq DESC, result_id DESC) = 1
), p AS (SELECT *, (CASE
    WHEN odds IS NULL THEN NULL
    WHEN lower(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')) = 'evens' THEN 1.0
    WHEN regexp_extract(odds, '^\s*(\S+)', 1) = '-' THEN 1000.0
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+/\d+$')
      THEN split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 1)::DOUBLE
         / nullif(split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 2)::DOUBLE, 0)
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+$')
      THEN regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')::DOUBLE
    ELSE NULL END) + 1 AS back FROM r)
SELECT date, time, city, horse,
       printf('%.2f', CASE WHEN (trim(finished) IS NULL OR trim(finished) = 'NR') THEN 0 WHEN back IS NULL THEN NULL WHEN (coalesce(trim(finished) IN ('1', '1.0'), false)) THEN 2 * (back - 1) ELSE -2 END)::DOUBLE AS result_conservador,
       printf('%.2f', CASE WHEN (trim(finished) IS NULL OR trim(finished) = 'NR') THEN 0 WHEN back IS NULL THEN NULL WHEN (coalesce(trim(finished) IN ('1', '1.0'), false)) THEN 4 * (back - 1) ELSE -4 END)::DOUBLE AS result_mediano,
       printf('%.2f', CASE WHEN (trim(finished) IS NULL OR trim(finished) = 'NR') THEN 0 WHEN back IS NULL THEN NULL WHEN (coalesce(trim(finished) IN ('1', '1.0'), false)) THEN 8 * (back - 1) ELSE -8 END)::DOUBLE AS result_agressivo
FROM p
