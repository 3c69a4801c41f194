-- Settled bets of the latest scored day with display names.
WITH r0 AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM race_results
),
r AS (
  SELECT * FROM r0
  QUALIFY row_number() OVER (PARTITION BY date, time, city, horse
                             ORDER BY ingest_seq DESC, result_id DESC) = 1
),
sc AS (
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
settled AS (
  SELECT b.*, trim(x.finished) AS finished, x.horses_race AS declared, 1 AS num_apostas,
         CASE WHEN (coalesce(trim(x.finished) IN ('1', '1.0'), false)) THEN 1 ELSE 0 END AS acc_apostas,
         CASE WHEN (coalesce(trim(x.finished) IN ('1', '1.0'), false)) THEN 2 * (b.betfair_back - 1) ELSE -2 END AS conservador
  FROM bets b JOIN r x ON x.date = b.date AND x.time = b.time AND x.city = b.city AND x.horse = b.horse
  WHERE trim(x.finished) IS DISTINCT FROM 'NR'
),
ledger AS (
  SELECT *,
         sum(conservador) OVER (PARTITION BY model, snapshot, date ORDER BY time, city, horse
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS conservador_timeline,
         row_number() OVER (PARTITION BY model, snapshot, date ORDER BY time, city, horse) AS rn
  FROM settled
),
marks AS (
  SELECT model, snapshot, date,
         coalesce(min(CASE WHEN conservador_timeline > 8 THEN rn END), max(rn)) AS stop
  FROM ledger GROUP BY model, snapshot, date
),
ledger2 AS (
  SELECT l.*, CASE WHEN l.rn = m.stop THEN l.conservador_timeline END AS estrategia
  FROM ledger l JOIN marks m USING (model, snapshot, date)
)
SELECT model, snapshot, date, time, city, horse,
       upper(left(horse, 1)) || substring(horse, 2) AS horse_display,
       upper(left(city, 1)) || substring(city, 2) AS city_display,
       betfair_back, finished,
       CASE WHEN regexp_matches(trim(declared), '^\d+$') THEN trim(declared)::INT END AS field,
       printf('%.2f', conservador * 50)::DOUBLE AS payoff_50
FROM settled WHERE date = (SELECT max(date) FROM model_scores)
