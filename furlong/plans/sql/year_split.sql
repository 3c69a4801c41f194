-- Train, test or dropped by year.
WITH r0 AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM race_results
),
r AS (
  SELECT * FROM r0
  QUALIFY row_number() OVER (PARTITION BY date, time, city, horse
                             ORDER BY ingest_seq DESC, result_id DESC) = 1
), b AS (SELECT min(year(date)) AS lo, max(year(date)) AS hi FROM r)
SELECT date, time, city, horse, year(date)::INT AS year,
       CASE WHEN year(date) = lo THEN 'dropped' WHEN year(date) = hi THEN 'test' ELSE 'train' END AS split
FROM r, b
