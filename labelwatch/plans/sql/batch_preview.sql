SELECT batch_id, CAST(rank AS INTEGER) AS rank, request_id, prediction, score FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id
                               ORDER BY request_id, score, path NULLS FIRST, prediction NULLS FIRST) AS rank
  FROM (SELECT DISTINCT * FROM prediction_history WHERE request_id IS NOT NULL)) WHERE rank <= 10
