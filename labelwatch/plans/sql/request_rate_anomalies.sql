WITH d AS (SELECT DISTINCT * FROM prediction_history),
counts AS (SELECT date_trunc('minute', scored_ts AT TIME ZONE 'UTC') AS minute, count(*) AS n FROM d GROUP BY 1),
span AS (SELECT min(minute) AS lo, max(minute) AS hi FROM counts),
series AS (SELECT g.minute, coalesce(c.n, 0) AS n
           FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MINUTE) g(minute) LEFT JOIN counts c USING (minute)),
w AS (SELECT minute, n,
             avg(n) OVER win AS baseline_mean, stddev_pop(n) OVER win AS baseline_sd, count(*) OVER win AS k,
             sum(n) OVER win AS s, sum(n * n) OVER win AS q
      FROM series WINDOW win AS (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT minute, n AS n_rows, baseline_mean, baseline_sd, CASE WHEN n > baseline_mean THEN 'high' ELSE 'low' END AS direction
FROM w
-- |n - mean| > 3 sd in exact integer form: (60 n - s)^2 > 9 (60 q - s^2)
WHERE k = 60 AND (60 * n - s) * (60 * n - s) > 9 * (60 * q - s * s)
