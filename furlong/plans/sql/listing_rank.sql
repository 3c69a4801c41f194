-- Bookmaker listing rank with unpriced rows at the bottom.
WITH b AS (
  SELECT quote_id, snapshot, url, captured_at, row_pos, len(list_filter(list_transform(cells, lambda c: CASE WHEN regexp_matches(trim(c), '^\d+/\d+$') THEN printf('%.2f', split_part(trim(c), '/', 1)::DOUBLE / nullif(split_part(trim(c), '/', 2)::DOUBLE, 0))::DOUBLE WHEN regexp_matches(trim(c), '^\d+$') THEN trim(c)::DOUBLE END), lambda x: x IS NOT NULL)) = 0 AS unp
  FROM bookmaker_quotes
), k AS (
  SELECT quote_id, row_number() OVER (PARTITION BY snapshot, url, captured_at ORDER BY row_pos, quote_id) AS k
  FROM b WHERE unp
)
SELECT b.quote_id,
  (CASE WHEN NOT b.unp
        THEN b.row_pos - CASE WHEN EXISTS (SELECT 1 FROM b b2 WHERE b2.snapshot = b.snapshot AND b2.url = b.url
                              AND b2.captured_at = b.captured_at AND b2.unp AND b2.row_pos < b.row_pos) THEN 1 ELSE 0 END
        ELSE (SELECT count(*) FROM b b3 WHERE b3.snapshot = b.snapshot AND b3.url = b.url
              AND b3.captured_at = b.captured_at) - k.k + 1 END)::INT AS started
FROM b LEFT JOIN k USING (quote_id)
