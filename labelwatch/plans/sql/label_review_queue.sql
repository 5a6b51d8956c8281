WITH d AS (
  SELECT DISTINCT * FROM prediction_history
), c AS (
  SELECT * FROM d WHERE prediction NOT IN ('tf_error', 'Cant read the image.', 'bad_request')
), weak AS (
  SELECT prediction FROM c GROUP BY prediction
  HAVING count(*) >= 0.01 * (SELECT count(*) FROM c) AND avg(score) < 43
), images AS (
  SELECT prediction, path, min(score) AS score FROM c
  WHERE path IS NOT NULL AND prediction IN (SELECT prediction FROM weak)
  GROUP BY prediction, path
)
SELECT prediction, row_number() OVER (PARTITION BY prediction ORDER BY score, path)::INTEGER AS rank, path, score
FROM images
QUALIFY rank <= 100
