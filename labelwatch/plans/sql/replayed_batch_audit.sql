WITH g AS (SELECT batch_id, count(*) AS k FROM prediction_history GROUP BY request_id, batch_id, request_ts, scored_ts, prediction, score, path)
SELECT batch_id, sum(k) AS n_rows, count(*) AS n_distinct, sum(k) - count(*) AS n_repeated
FROM g GROUP BY batch_id HAVING max(k) > 1
