-- Best recent finish and won-last flags of runner and rivals.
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
),
priced AS (SELECT *, CASE
    WHEN odds IS NULL THEN NULL
    WHEN lower(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')) = 'evens' THEN 1.0
    WHEN regexp_extract(odds, '^\s*(\S+)', 1) = '-' THEN 1000.0
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+/\d+$')
      THEN split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 1)::DOUBLE
         / nullif(split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 2)::DOUBLE, 0)
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+$')
      THEN regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')::DOUBLE
    ELSE NULL END AS price FROM r),
ranked AS (
  SELECT date, time, city, horse, row_number() OVER (PARTITION BY date, time, city ORDER BY price, horse) AS started
  FROM priced WHERE price < 1000
),
rf AS (
  SELECT a.date, a.time, a.city, a.horse, f.*, f1.race_1 AS a1_1, f1.race_2 AS a1_2, f1.race_3 AS a1_3,
         f1.race_4 AS a1_4, f1.race_5 AS a1_5, f2.race_1 AS a2_1, f2.race_2 AS a2_2, f2.race_3 AS a2_3,
         f2.race_4 AS a2_4, f2.race_5 AS a2_5
  FROM ranked a
  JOIN form f ON f.date = a.date AND f.time = a.time AND f.city = a.city AND f.horse = a.horse
  LEFT JOIN ranked r1 ON r1.date = a.date AND r1.time = a.time AND r1.city = a.city
       AND r1.started = CASE WHEN a.started = 1 THEN 2 ELSE 1 END
  LEFT JOIN form f1 ON f1.date = r1.date AND f1.time = r1.time AND f1.city = r1.city AND f1.horse = r1.horse
  LEFT JOIN ranked r2 ON r2.date = a.date AND r2.time = a.time AND r2.city = a.city
       AND r2.started = CASE WHEN a.started <= 2 THEN 3 ELSE 2 END
  LEFT JOIN form f2 ON f2.date = r2.date AND f2.time = r2.time AND f2.city = r2.city AND f2.horse = r2.horse
)
SELECT date, time, city, horse,
       least(race_1, race_2, race_3, race_4, race_5)::INT AS best_position,
       CASE WHEN race_1 = 1 THEN 1 ELSE 0 END AS won_last_race,
       least(a1_1, a1_2, a1_3, a1_4, a1_5)::INT AS best_position_adv1,
       CASE WHEN a1_1 IS NULL THEN NULL WHEN a1_1 = 1 THEN 1 ELSE 0 END AS won_last_race_adv1,
       least(a2_1, a2_2, a2_3, a2_4, a2_5)::INT AS best_position_adv2,
       CASE WHEN a2_1 IS NULL THEN NULL WHEN a2_1 = 1 THEN 1 ELSE 0 END AS won_last_race_adv2
FROM rf
