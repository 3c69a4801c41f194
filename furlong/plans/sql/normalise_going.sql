-- Raw going texts mapped to their normal form.
WITH g AS (
  SELECT going FROM exchange_quotes WHERE going IS NOT NULL
  UNION SELECT going FROM race_results WHERE going IS NOT NULL
), c AS (SELECT going, trim(split_part(lower(going), '(', 1)) AS base FROM g)
SELECT going AS going_raw, CASE base
  WHEN 'standard to slow' THEN 'standard'
  WHEN 'chase course: good' THEN 'good'
  WHEN 'chase course: soft to heavy, hurdles course: soft' THEN 'soft'
  WHEN 'chase course: good, hurdles course: good to soft' THEN 'good'
  WHEN 'chase course: heavy, hurdles course: soft to heavy' THEN 'heavy'
  WHEN 'chase course: good to soft' THEN 'good to soft'
  WHEN 'chase course: soft' THEN 'soft'
  ELSE base END AS going
FROM c
