-- Profit, bets and hit rate of placed bets per model, snapshot and year.
WITH r0 AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM race_results
),
r AS (
  SELECT * FROM r0
  QUALIFY row_number() OVER (PARTITION BY date, time, city, horse
                             ORDER BY ingest_seq DESC, result_id DESC) = 1
), sc AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM model_scores WHERE win_chance IS NOT NULL AND NOT isnan(win_chance)
  QUALIFY row_number() OVER (PARTITION BY model, snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY scored_at DESC, score_id DESC) = 1
),
strong AS (
  SELECT *, 'strong' AS pick FROM sc WHERE win_chance > 0.5 AND betfair_back >= 1.2
),
fallback AS (
  SELECT *, 'fallback' AS pick FROM sc WHERE win_chance <= 0.5
  QUALIFY row_number() OVER (PARTITION BY model, snapshot, date
                             ORDER BY loose_chance NULLS FIRST, time, city, horse) <= 3
),
bets AS (SELECT * FROM strong UNION ALL SELECT * FROM fallback),
j AS (SELECT s.*, x.finished FROM sc s JOIN r x ON x.date = s.date AND x.time = s.time AND x.city = s.city AND x.horse = s.horse)
SELECT model, snapshot, year(date)::INT AS year,
       printf('%.2f', sum(CASE WHEN win_chance <= 0.5 THEN 0 WHEN (coalesce(trim(finished) IN ('1', '1.0'), false)) THEN 2 * (betfair_back - 1)
                               WHEN trim(finished) = 'NR' THEN 0 ELSE -2 END))::DOUBLE AS profit,
       count(*) FILTER (WHERE win_chance > 0.5)::BIGINT AS bets,
       CASE WHEN count(*) FILTER (WHERE win_chance > 0.5) > 0
            THEN printf('%.4f', count(*) FILTER (WHERE win_chance > 0.5 AND (coalesce(trim(finished) IN ('1', '1.0'), false)))::DOUBLE
                               / count(*) FILTER (WHERE win_chance > 0.5))::DOUBLE END AS hit_rate
FROM j GROUP BY ALL
