WITH d AS (SELECT DISTINCT * FROM prediction_history), daily AS (
  SELECT CAST(request_ts AT TIME ZONE 'UTC' AS DATE) AS day, prediction, count(*) AS count, avg(score) AS avg_confidence
  FROM d GROUP BY 1, 2
), days AS (SELECT day, sum(count) AS day_rows FROM daily GROUP BY day),
shares AS (SELECT daily.*, count / day_rows AS share FROM daily JOIN days USING (day)),
pairs AS (
  SELECT coalesce(a.day, b.day + 1) AS day, abs(coalesce(a.share, 0) - coalesce(b.share, 0)) AS diff
  FROM shares a FULL OUTER JOIN shares b ON a.day = b.day + 1 AND a.prediction = b.prediction
), tvd AS (SELECT day, sum(diff) / 2 AS tvd FROM pairs GROUP BY day)
SELECT d0.day, CAST(d0.day_rows AS BIGINT) AS n_rows, CASE WHEN prev.day IS NOT NULL THEN tvd.tvd END AS tvd
FROM days d0 LEFT JOIN tvd USING (day) LEFT JOIN days prev ON prev.day = d0.day - 1
