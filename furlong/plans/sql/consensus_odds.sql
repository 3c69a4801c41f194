-- Parsed quote list and its mean per bookmaker row.
WITH b AS (SELECT quote_id, list_filter(list_transform(cells, lambda c: CASE WHEN regexp_matches(trim(c), '^\d+/\d+$') THEN printf('%.2f', split_part(trim(c), '/', 1)::DOUBLE / nullif(split_part(trim(c), '/', 2)::DOUBLE, 0))::DOUBLE WHEN regexp_matches(trim(c), '^\d+$') THEN trim(c)::DOUBLE END), lambda x: x IS NOT NULL) AS odd_list FROM bookmaker_quotes)
SELECT quote_id, odd_list,
       CASE WHEN len(odd_list) > 0 THEN printf('%.2f', list_sum(odd_list) / len(odd_list))::DOUBLE END AS oddschecker
FROM b
