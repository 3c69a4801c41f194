-- Win-chance margin over the next runner by price.
WITH sc AS (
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
o AS (SELECT *, lead(win_chance) OVER (PARTITION BY model, snapshot, date, time, city ORDER BY betfair_back, horse) AS nxt FROM sc)
SELECT model, snapshot, date, time, city, horse,
       CASE WHEN nxt IS NOT NULL AND win_chance - nxt > 0.4 THEN 1 ELSE 0 END AS signal
FROM o
