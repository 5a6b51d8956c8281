WITH d AS (SELECT DISTINCT * FROM prediction_history),
l AS (SELECT prediction, count(*) AS log_count, sum(score) AS log_acc_score FROM d GROUP BY prediction)
SELECT coalesce(s.prediction, l.prediction) AS prediction, s.count AS store_count, s.acc_score AS store_acc_score,
       l.log_count, l.log_acc_score, coalesce(s.count, 0) - coalesce(l.log_count, 0) AS count_diff
FROM label_stats s FULL OUTER JOIN l ON s.prediction = l.prediction
