WITH p AS (SELECT DISTINCT ON (query_id, run_id, batch_id) * FROM stream_progress)
SELECT query_id, run_id, batch_id, num_input_rows AS n_rows, duration_ms,
       CASE WHEN duration_ms > 0 THEN num_input_rows / (duration_ms / 1000.0) END AS rows_per_s,
       duration_ms <= 15000 AS keeping_up
FROM p
