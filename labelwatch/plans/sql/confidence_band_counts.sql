WITH d AS (SELECT DISTINCT * FROM prediction_history), c AS (SELECT * FROM d WHERE regexp_full_match(prediction, '[0-9]+'))
SELECT prediction, CAST(least(floor(score / 10), 9) AS INTEGER) AS band, count(*) AS count FROM c GROUP BY 1, 2
