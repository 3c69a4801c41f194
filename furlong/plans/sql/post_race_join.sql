-- Live exchange card with results and payoffs at 2, 4 and 8.
WITH r0 AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM race_results
),
r AS (
  SELECT * FROM r0
  QUALIFY row_number() OVER (PARTITION BY date, time, city, horse
                             ORDER BY ingest_seq DESC, result_id DESC) = 1
), x AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM exchange_quotes
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY ingest_seq DESC, quote_id DESC) = 1
)
SELECT x.date, x.time, x.city, x.horse, x.betfair_back, trim(r.finished) AS finished, r.horse_age,
       r.horse_weight, r.trainer, r.gap,
       CASE WHEN (coalesce(trim(r.finished) IN ('1', '1.0'), false)) THEN 1 ELSE 0 END AS winner,
       printf('%.2f', CASE WHEN (trim(r.finished) IS NULL OR trim(r.finished) = 'NR') THEN 0 WHEN x.betfair_back IS NULL THEN NULL WHEN (coalesce(trim(r.finished) IN ('1', '1.0'), false)) THEN 2 * (x.betfair_back - 1) ELSE -2 END)::DOUBLE AS result_conservador,
       printf('%.2f', CASE WHEN (trim(r.finished) IS NULL OR trim(r.finished) = 'NR') THEN 0 WHEN x.betfair_back IS NULL THEN NULL WHEN (coalesce(trim(r.finished) IN ('1', '1.0'), false)) THEN 4 * (x.betfair_back - 1) ELSE -4 END)::DOUBLE AS result_mediano,
       printf('%.2f', CASE WHEN (trim(r.finished) IS NULL OR trim(r.finished) = 'NR') THEN 0 WHEN x.betfair_back IS NULL THEN NULL WHEN (coalesce(trim(r.finished) IN ('1', '1.0'), false)) THEN 8 * (x.betfair_back - 1) ELSE -8 END)::DOUBLE AS result_agressivo
FROM x LEFT JOIN r ON r.date = x.date AND r.time = x.time AND r.city = x.city AND r.horse = x.horse
WHERE x.snapshot = 'live'
