WITH RECURSIVE d AS (SELECT DISTINCT * FROM prediction_history), c AS (SELECT * FROM d WHERE regexp_full_match(prediction, '[0-9]+')),
mu AS (SELECT prediction, avg(score) AS baseline FROM c
       WHERE CAST(request_ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-03-08' GROUP BY 1),
daily AS (SELECT prediction, CAST(request_ts AT TIME ZONE 'UTC' AS DATE) AS day, avg(score) AS m FROM c GROUP BY 1, 2),
steps AS (SELECT daily.prediction, day, baseline, baseline - m - 2 AS x,
                 row_number() OVER (PARTITION BY daily.prediction ORDER BY day) AS k
          FROM daily JOIN mu USING (prediction)),
cusum AS (
  SELECT prediction, k, day, baseline, greatest(0, x) AS s FROM steps WHERE k = 1
  UNION ALL
  SELECT st.prediction, st.k, st.day, st.baseline, greatest(0, cu.s + st.x)
  FROM cusum cu JOIN steps st ON st.prediction = cu.prediction AND st.k = cu.k + 1
)
SELECT prediction, any_value(baseline) AS baseline, min(day) FILTER (WHERE s > 10) AS alarm_day, max(s) AS max_cusum
FROM cusum GROUP BY prediction
