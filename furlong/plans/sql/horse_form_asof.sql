-- Last five finishes before the race date, by brute-force inequality join.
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
prior AS (
  SELECT p.date, p.time, p.city, p.horse, h.finished_int AS fi,
         row_number() OVER (PARTITION BY p.date, p.time, p.city, p.horse
                            ORDER BY h.date DESC, h.time DESC, h.city DESC) AS k
  FROM lab p JOIN lab h ON h.horse = p.horse AND h.date < p.date
),
form AS (
  SELECT l.date, l.time, l.city, l.horse,
         coalesce(max(CASE WHEN k = 1 THEN fi END), 99)::INT AS race_1,
         coalesce(max(CASE WHEN k = 2 THEN fi END), 99)::INT AS race_2,
         coalesce(max(CASE WHEN k = 3 THEN fi END), 99)::INT AS race_3,
         coalesce(max(CASE WHEN k = 4 THEN fi END), 99)::INT AS race_4,
         coalesce(max(CASE WHEN k = 5 THEN fi END), 99)::INT AS race_5
  FROM lab l LEFT JOIN prior q
    ON q.date = l.date AND q.time = l.time AND q.city = l.city AND q.horse = l.horse AND q.k <= 5
  GROUP BY l.date, l.time, l.city, l.horse
)
SELECT * FROM form
