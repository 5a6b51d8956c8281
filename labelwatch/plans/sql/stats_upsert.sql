WITH d AS (SELECT DISTINCT * FROM prediction_history),
l AS (SELECT prediction, count(*) AS count, sum(score) AS acc_score FROM d GROUP BY prediction)
SELECT coalesce(s.prediction, l.prediction) AS prediction, coalesce(s.count, 0) + coalesce(l.count, 0) AS count,
       coalesce(s.acc_score, 0) + coalesce(l.acc_score, 0) AS acc_score
FROM label_stats s FULL OUTER JOIN l ON s.prediction = l.prediction
