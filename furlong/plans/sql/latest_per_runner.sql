-- Latest exchange quote per snapshot and runner.
WITH x AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM exchange_quotes
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY ingest_seq DESC, quote_id DESC) = 1
)
SELECT snapshot, date, time, city, horse, quote_id, ingest_seq, row_pos, jockey, betfair_back, betfair_lay FROM x
