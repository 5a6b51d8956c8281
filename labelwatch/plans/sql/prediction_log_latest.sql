SELECT request_id, batch_id, prediction, score, path FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY batch_id DESC, path DESC NULLS LAST, prediction DESC, score DESC) AS r
  FROM prediction_history WHERE request_id IS NOT NULL) WHERE r = 1
