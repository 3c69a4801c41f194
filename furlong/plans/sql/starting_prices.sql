-- Each distinct odds text and its fractional price.
WITH t AS (SELECT DISTINCT odds FROM race_results WHERE odds IS NOT NULL)
SELECT odds AS odds_text, CASE
    WHEN odds IS NULL THEN NULL
    WHEN lower(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')) = 'evens' THEN 1.0
    WHEN regexp_extract(odds, '^\s*(\S+)', 1) = '-' THEN 1000.0
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+/\d+$')
      THEN split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 1)::DOUBLE
         / nullif(split_part(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '/', 2)::DOUBLE, 0)
    WHEN regexp_matches(regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', ''), '^\d+$')
      THEN regexp_replace(regexp_extract(odds, '^\s*(\S+)', 1), '(?i)j?f$', '')::DOUBLE
    ELSE NULL END AS price FROM t
