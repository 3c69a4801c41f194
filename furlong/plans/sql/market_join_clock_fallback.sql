-- Market join with a one-hour clock shift for days that matched nothing.
WITH x AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse) FROM exchange_quotes
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY ingest_seq DESC, quote_id DESC) = 1
), bk AS (
  SELECT * REPLACE (trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse), list_filter(list_transform(cells, lambda c: CASE WHEN regexp_matches(trim(c), '^\d+/\d+$') THEN printf('%.2f', split_part(trim(c), '/', 1)::DOUBLE / nullif(split_part(trim(c), '/', 2)::DOUBLE, 0))::DOUBLE WHEN regexp_matches(trim(c), '^\d+$') THEN trim(c)::DOUBLE END), lambda x: x IS NOT NULL) AS odd_list FROM bookmaker_quotes
  QUALIFY row_number() OVER (PARTITION BY snapshot, date, time, city, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', ''))
                             ORDER BY ingest_seq DESC, quote_id DESC) = 1
),
hit AS (
  SELECT x.date, x.snapshot, max(CASE WHEN bk.quote_id IS NULL THEN 0 ELSE 1 END) AS any_hit
  FROM x LEFT JOIN bk ON bk.snapshot = x.snapshot AND bk.date = x.date AND bk.time = x.time
                     AND bk.city = x.city AND bk.horse = x.horse
  GROUP BY x.date, x.snapshot
),
xs AS (
  SELECT x.*, CASE WHEN h.any_hit = 0 THEN 1 ELSE 0 END AS shifted,
         CASE WHEN h.any_hit = 0 AND regexp_matches(x.time, '^\d{1,2}:\d{2}$')
              THEN lpad(((split_part(x.time, ':', 1)::INT + 1) % 24)::VARCHAR, 2, '0') || ':' || split_part(x.time, ':', 2)
              ELSE x.time END AS t2
  FROM x JOIN hit h ON h.date = x.date AND h.snapshot = x.snapshot
)
SELECT xs.snapshot, xs.date, xs.t2 AS time, xs.city, xs.horse, xs.shifted,
       CASE WHEN bk.quote_id IS NULL THEN 0 ELSE 1 END AS matched
FROM xs LEFT JOIN bk ON bk.snapshot = xs.snapshot AND bk.date = xs.date AND bk.time = xs.t2
                    AND bk.city = xs.city AND bk.horse = xs.horse
