WITH d AS (SELECT DISTINCT * FROM prediction_history)
SELECT prediction, count(*) AS count, sum(score) AS acc_score, sum(score) / count(*) AS avg_confidence,
       count(*) / sum(count(*)) OVER () AS share
FROM d GROUP BY prediction
