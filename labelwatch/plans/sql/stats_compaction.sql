WITH d AS (SELECT DISTINCT * FROM prediction_history)
SELECT prediction, count(*) AS count, sum(score) AS acc_score, CAST(80639 AS BIGINT) AS last_batch_id
FROM d WHERE batch_id <= 80639 GROUP BY prediction
