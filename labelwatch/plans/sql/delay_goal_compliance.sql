WITH d AS (SELECT DISTINCT * FROM prediction_history)
SELECT date_trunc('hour', scored_ts AT TIME ZONE 'UTC') AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch_us(scored_ts) - epoch_us(request_ts)) / 1e6 <= 60) AS n_within_goal,
       count(*) FILTER (WHERE (epoch_us(scored_ts) - epoch_us(request_ts)) / 1e6 <= 60) / count(*) AS share_within,
       max((epoch_us(scored_ts) - epoch_us(request_ts)) / 1e6) AS max_delay_s
FROM d GROUP BY 1
