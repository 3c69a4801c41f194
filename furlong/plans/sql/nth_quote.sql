-- Eleventh parsed quote, 0 when fewer.
WITH b AS (SELECT quote_id, list_filter(list_transform(cells, lambda c: CASE WHEN regexp_matches(trim(c), '^\d+/\d+$') THEN printf('%.2f', split_part(trim(c), '/', 1)::DOUBLE / nullif(split_part(trim(c), '/', 2)::DOUBLE, 0))::DOUBLE WHEN regexp_matches(trim(c), '^\d+$') THEN trim(c)::DOUBLE END), lambda x: x IS NOT NULL) AS l FROM bookmaker_quotes)
SELECT quote_id, len(l)::INT AS n_quotes, coalesce(l[11], 0.0) AS odds FROM b
