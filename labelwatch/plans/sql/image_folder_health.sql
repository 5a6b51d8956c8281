WITH d AS (
  SELECT DISTINCT * FROM prediction_history WHERE path IS NOT NULL
), f AS (
  SELECT d.*, left(path, i::INTEGER - 1) AS folder
  FROM d, LATERAL (SELECT unnest(range(2, length(path) + 1)) AS i) AS places
  WHERE path[i] = '/'
)
SELECT date_trunc('week', request_ts)::DATE AS week_start, folder, count(*) AS n_predictions,
       count(*) FILTER (prediction = 'Cant read the image.') AS n_read_error,
       count(*) FILTER (prediction = 'tf_error') AS n_tf_error,
       avg(score) FILTER (prediction NOT IN ('tf_error', 'Cant read the image.', 'bad_request')) AS avg_confidence
FROM f GROUP BY ALL
