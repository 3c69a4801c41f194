-- Distance texts in yards from miles and furlongs.
SELECT DISTINCT distance,
  CASE WHEN regexp_matches(distance, '\d+\s*m') OR regexp_matches(distance, '\d+\s*f')
       THEN (1760 * coalesce(nullif(regexp_extract(distance, '(\d+)\s*m', 1), '')::INT, 0)
           + 220 * coalesce(nullif(regexp_extract(distance, '(\d+)\s*f', 1), '')::INT, 0)) END::INT AS distance_int
FROM race_results WHERE distance IS NOT NULL
