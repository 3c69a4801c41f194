-- Jockey won yesterday / within 15 days, by range self-join.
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
),
jd AS (SELECT trim(jockey) AS jockey, date, max(winner) AS won FROM lab WHERE jockey IS NOT NULL GROUP BY 1, 2)
SELECT a.jockey, a.date,
       coalesce(max(CASE WHEN b.date = a.date - 1 AND b.won = 1 THEN 1 END), 0)::INT AS jockey_won_yesterday,
       coalesce(max(CASE WHEN b.won = 1 THEN 1 END), 0)::INT AS jockey_won_last_15_days
FROM jd a LEFT JOIN jd b ON b.jockey = a.jockey AND b.date BETWEEN a.date - 15 AND a.date - 1
GROUP BY a.jockey, a.date
