-- Numeric finish and winner flag per result.
WITH r0 AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM race_results
),
r AS (
  SELECT * FROM r0
  QUALIFY row_number() OVER (PARTITION BY date, time, city, horse
                             ORDER BY ingest_seq DESC, result_id DESC) = 1
),
lab AS (
  SELECT *, CASE
    WHEN regexp_matches(trim(finished), '^\d+(\.0)?$') THEN regexp_replace(trim(finished), '\.0$', '')::INT
    WHEN regexp_matches(trim(horses_race), '^\d+$') THEN trim(horses_race)::INT
    ELSE 99 END AS finished_int, CASE WHEN (coalesce(trim(finished) IN ('1', '1.0'), false)) THEN 1 ELSE 0 END AS winner FROM r
)
SELECT date, time, city, horse, finished_int, winner FROM lab
