WITH d AS (SELECT DISTINCT * FROM prediction_history), daily AS (
  SELECT CAST(request_ts AT TIME ZONE 'UTC' AS DATE) AS day, prediction, count(*) AS count, avg(score) AS avg_confidence
  FROM d GROUP BY 1, 2
), days AS (SELECT day, sum(count) AS day_rows FROM daily GROUP BY day),
shares AS (SELECT daily.*, count / day_rows AS share FROM daily JOIN days USING (day))
SELECT CAST(s.day AS TIMESTAMP) AS window_start, s.prediction, s.count, s.share, s.avg_confidence,
       CASE WHEN pd.day IS NOT NULL THEN s.share - coalesce(p.share, 0) END AS share_delta,
       CASE WHEN pd.day IS NOT NULL THEN s.avg_confidence - p.avg_confidence END AS confidence_delta
FROM shares s
LEFT JOIN shares p ON p.day = s.day - 1 AND p.prediction = s.prediction
LEFT JOIN days pd ON pd.day = s.day - 1
