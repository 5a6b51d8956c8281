WITH d AS (SELECT DISTINCT * FROM prediction_history)
SELECT request_id, batch_id, request_ts AT TIME ZONE 'UTC' AS request_ts, scored_ts AT TIME ZONE 'UTC' AS scored_ts,
       (epoch_us(scored_ts) - epoch_us(request_ts)) / 1e6 AS delay_s, prediction
FROM d WHERE (epoch_us(scored_ts) - epoch_us(request_ts)) / 1e6 > 3600
