WITH p AS (SELECT DISTINCT ON (query_id, run_id, batch_id) * FROM stream_progress),
q AS (SELECT query_id, count(*) AS n_batches, sum(num_input_rows) AS total_rows, sum(duration_ms) / 1000.0 AS total_s,
             count(*) FILTER (WHERE duration_ms <= 15000) AS n_keeping_up
      FROM p WHERE duration_ms IS NOT NULL GROUP BY query_id)
SELECT query_id, n_batches, CAST(total_rows AS BIGINT) AS total_rows, total_s,
       CASE WHEN total_s <> 0 THEN total_rows / total_s END AS rows_per_s, n_keeping_up,
       CASE WHEN total_s <> 0 THEN total_rows / total_s END >= 1000 AS goal_met
FROM q
