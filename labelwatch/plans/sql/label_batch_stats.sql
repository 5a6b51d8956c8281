WITH d AS (SELECT DISTINCT * FROM prediction_history)
SELECT batch_id, prediction, count(*) AS count, sum(score) AS acc_score FROM d GROUP BY batch_id, prediction
