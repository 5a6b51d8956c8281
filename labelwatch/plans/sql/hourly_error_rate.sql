WITH d AS (SELECT DISTINCT * FROM prediction_history)
SELECT date_trunc('hour', scored_ts AT TIME ZONE 'UTC') AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE prediction = 'tf_error') AS n_tf_error,
       count(*) FILTER (WHERE prediction = 'Cant read the image.') AS n_read_error,
       count(*) FILTER (WHERE prediction = 'bad_request') AS n_bad_request,
       count(*) FILTER (WHERE prediction IN ('tf_error', 'Cant read the image.', 'bad_request')) / count(*) AS error_share
FROM d GROUP BY 1
