-- Runner key parts derived the same way for both sources.
SELECT 'bookmaker' AS source, quote_id,
       replace(regexp_replace(string_split(url, '/')[-3], '^\d{4}-\d{2}-\d{2}-', ''), '-', ' ') AS city,
       string_split(url, '/')[-2] AS time, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse
FROM bookmaker_quotes
UNION ALL
SELECT 'exchange' AS source, quote_id,
       lower(trim(regexp_extract(trim(venue), '^\S+\s*(.*)$', 1))) AS city,
       regexp_extract(trim(venue), '^(\S+)', 1) AS time, trim(regexp_replace(trim(replace(horse, '''', '')), '\([^()]*\)\s*$', '')) AS horse
FROM exchange_quotes
