-- Alphabetical going codes.
SELECT going, (row_number() OVER (ORDER BY going) - 1)::INT AS code
FROM (SELECT DISTINCT lower(trim(going)) AS going FROM race_results WHERE going IS NOT NULL)
