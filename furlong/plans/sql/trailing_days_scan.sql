-- Scored rows of the 90 days ending on the latest scored date.
SELECT * FROM model_scores WHERE date BETWEEN (SELECT max(date) FROM model_scores) - 89 AND (SELECT max(date) FROM model_scores)
