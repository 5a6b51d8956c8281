WITH p AS (SELECT DISTINCT ON (query_id, run_id, batch_id) * FROM stream_progress),
runs AS (SELECT query_id, run_id, min(trigger_ts AT TIME ZONE 'UTC') AS first_trigger_ts, min(batch_id) AS first_batch_id,
                max(batch_id) AS last_batch_id, count(*) AS n_batches, sum(num_input_rows) AS n_input_rows
         FROM p GROUP BY query_id, run_id)
SELECT query_id, run_id, first_trigger_ts, first_batch_id, last_batch_id, n_batches, CAST(n_input_rows AS BIGINT) AS n_input_rows,
       first_batch_id <= lag(last_batch_id) OVER (PARTITION BY query_id ORDER BY first_trigger_ts, run_id) AS repeats_previous
FROM runs
