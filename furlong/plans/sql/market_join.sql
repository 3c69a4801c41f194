-- Exchange runners with bookmaker quote lists.
WITH x AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM exchange_quotes
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY ingest_seq DESC, quote_id DESC) = 1
), bk AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse), list_filter(list_transform(cells, lambda c: CASE WHEN regexp_matches(trim(c), '^\d+/\d+$') THEN printf('%.2f', split_part(trim(c), '/', 1)::DOUBLE / nullif(split_part(trim(c), '/', 2)::DOUBLE, 0))::DOUBLE WHEN regexp_matches(trim(c), '^\d+$') THEN trim(c)::DOUBLE END), lambda x: x IS NOT NULL) AS odd_list FROM bookmaker_quotes
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY ingest_seq DESC, quote_id DESC) = 1
)
SELECT x.snapshot, x.date, x.time, x.city, x.horse, x.jockey, x.betfair_back, x.betfair_lay, bk.odd_list,
       CASE WHEN bk.quote_id IS NULL THEN 0 ELSE 1 END AS matched
FROM x LEFT JOIN bk ON bk.snapshot = x.snapshot AND bk.date = x.date AND bk.time = x.time
                   AND bk.city = x.city AND bk.horse = x.horse
