-- Settled live cards up to the latest card date.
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
),
card AS (SELECT x.*, trim(r.finished) AS finished
         FROM x LEFT JOIN r ON r.date = x.date AND r.time = x.time AND r.city = x.city AND r.horse = x.horse
         WHERE x.snapshot = 'live'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date, time, city ORDER BY betfair_back, horse)::INT AS started
           FROM card WHERE betfair_back < 999)
SELECT date, time, city, horse, started, finished, betfair_back FROM ranked WHERE finished IS NOT NULL
