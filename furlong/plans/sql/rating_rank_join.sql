-- Place of each exchange runner in its race's latest rating list.
WITH x AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM exchange_quotes
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY ingest_seq DESC, quote_id DESC) = 1
),
rl AS (
  SELECT * FROM exchange_ratings
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city ORDER BY captured_at DESC, rating_id DESC) = 1
),
pos AS (
  SELECT snapshot, date, time, city, trim(regexp_replace(trim(replace(n.name, '''', '')), '\([^()]*\)\s*$', '')) AS horse, max(n.pos)::INT AS timeform
  FROM rl, unnest(names) WITH ORDINALITY AS n(name, pos)
  GROUP BY ALL
)
SELECT x.snapshot, x.date, x.time, x.city, x.horse, pos.timeform
FROM x LEFT JOIN pos USING (snapshot, date, time, city, horse)
