WITH d AS (SELECT DISTINCT * FROM prediction_history), c AS (SELECT * FROM d WHERE regexp_full_match(prediction, '[0-9]+')), daily AS (
  SELECT CAST(request_ts AT TIME ZONE 'UTC' AS DATE) AS day, prediction, count(*) AS count, avg(score) AS avg_confidence
  FROM c GROUP BY 1, 2
), days AS (SELECT day, sum(count) AS day_rows FROM daily GROUP BY day),
shares AS (SELECT daily.*, count / day_rows AS share FROM daily JOIN days USING (day))
SELECT day, prediction, count, share, avg_confidence FROM shares WHERE share >= 0.01 AND avg_confidence < 43
