-- Runners still priced down each exchange page.
SELECT a.quote_id,
  ((SELECT count(*) FROM exchange_quotes p WHERE p.snapshot = a.snapshot AND p.date = a.date AND p.time = a.time
      AND p.city = a.city AND p.captured_at = a.captured_at)
 - (SELECT count(*) FROM exchange_quotes p WHERE p.snapshot = a.snapshot AND p.date = a.date AND p.time = a.time
      AND p.city = a.city AND p.captured_at = a.captured_at AND p.betfair_back = 999 AND p.row_pos <= a.row_pos))::INT AS horses_race
FROM exchange_quotes a
