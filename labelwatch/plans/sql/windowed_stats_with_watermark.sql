WITH d AS (SELECT DISTINCT * FROM prediction_history),
b AS (SELECT batch_id, max(request_ts) AS bmax FROM d GROUP BY batch_id),
w AS (SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS wm FROM b),
kept AS (SELECT d.* FROM d JOIN w USING (batch_id) WHERE w.wm IS NULL OR d.request_ts >= w.wm),
fin AS (SELECT max(request_ts) - INTERVAL 1 HOUR AS wm FROM d)
SELECT date_trunc('day', request_ts AT TIME ZONE 'UTC') AS window_start, prediction, count(*) AS count, sum(score) AS acc_score
FROM kept, fin
WHERE (date_trunc('day', request_ts AT TIME ZONE 'UTC') + INTERVAL 1 DAY) <= (fin.wm AT TIME ZONE 'UTC')
GROUP BY 1, 2
