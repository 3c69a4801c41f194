-- Abbreviated exchange jockeys resolved against the horse's past jockeys.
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
p AS (SELECT snapshot, date, time, city, horse, trim(replace(jockey, '.', '')) AS d FROM x),
cand AS (
  SELECT p.snapshot, p.date, p.time, p.city, p.horse, trim(h.jockey) AS j
  FROM p JOIN r h ON h.horse = p.horse AND h.date < p.date AND h.jockey IS NOT NULL
       AND length(trim(h.jockey)) >= 3 AND length(p.d) >= 3
       AND substring(trim(h.jockey), length(trim(h.jockey)) - 2, 1) = substring(p.d, length(p.d) - 2, 1)
  QUALIFY row_number() OVER (PARTITION BY p.snapshot, p.date, p.time, p.city, p.horse
                             ORDER BY h.date DESC, h.time DESC, h.city DESC) = 1
)
SELECT p.snapshot, p.date, p.time, p.city, p.horse, coalesce(cand.j, p.d) AS jockey_resolved
FROM p LEFT JOIN cand USING (snapshot, date, time, city, horse)
