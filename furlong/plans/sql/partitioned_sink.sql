-- Latest score per model, snapshot and runner, failed scores dropped.
SELECT model, snapshot, date, time, city, horse, score_id, scored_at, betfair_back, win_chance, loose_chance
FROM (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse)
  FROM model_scores WHERE win_chance IS NOT NULL AND NOT isnan(win_chance)
)
QUALIFY row_number() OVER (PARTITION BY model, snapshot, date, time, city, horse
                           ORDER BY scored_at DESC, score_id DESC) = 1
