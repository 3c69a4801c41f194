-- Race-class flags of market names and titles.
SELECT 'market' AS kind, text, CASE WHEN contains(lower(text), 'hrd') THEN 1 ELSE 0 END AS hurdle, CASE WHEN contains(lower(text), 'chs') THEN 1 ELSE 0 END AS chase, CASE WHEN contains(lower(text), 'stks') THEN 1 ELSE 0 END AS stakes, CASE WHEN contains(lower(text), 'hcap') THEN 1 ELSE 0 END AS handicap, CASE WHEN contains(lower(text), 'nov') THEN 1 ELSE 0 END AS novice
FROM (SELECT DISTINCT market_name AS text FROM exchange_quotes WHERE market_name IS NOT NULL)
UNION ALL
SELECT 'title' AS kind, text, CASE WHEN contains(lower(text), 'hurdle') THEN 1 ELSE 0 END AS hurdle, CASE WHEN contains(lower(text), 'chase') THEN 1 ELSE 0 END AS chase, CASE WHEN contains(lower(text), 'stakes') THEN 1 ELSE 0 END AS stakes, CASE WHEN contains(lower(text), 'handicap') THEN 1 ELSE 0 END AS handicap, CASE WHEN contains(lower(text), 'novice') THEN 1 ELSE 0 END AS novice
FROM (SELECT DISTINCT title AS text FROM race_results WHERE title IS NOT NULL)
