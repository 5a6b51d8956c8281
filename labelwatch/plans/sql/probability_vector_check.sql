SELECT request_id, batch_id, reason FROM (
  SELECT request_id, batch_id,
    CASE WHEN error IS NOT NULL THEN 'model_error'
         WHEN probs IS NULL THEN 'null'
         WHEN len(probs) = 0 THEN 'empty'
         WHEN NOT list_bool_and(list_transform(probs, lambda x: isfinite(x))) THEN 'non_finite'
         WHEN list_bool_or(list_transform(probs, lambda x: x < 0)) THEN 'negative'
         WHEN len(probs) <> 1000 THEN 'bad_width'
         WHEN abs(list_sum(probs) - 1) > 1e-6 THEN 'bad_sum' END AS reason
  FROM model_outputs) WHERE reason IS NOT NULL
