-- Both quote tables stacked on shared columns.
SELECT 'bookmaker' AS source, quote_id, ingest_seq, snapshot, captured_at, date, time, city, row_pos, horse FROM bookmaker_quotes
UNION ALL
SELECT 'exchange' AS source, quote_id, ingest_seq, snapshot, captured_at, date, time, city, row_pos, horse FROM exchange_quotes
