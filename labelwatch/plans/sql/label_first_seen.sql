SELECT prediction, min(scored_ts AT TIME ZONE 'UTC') AS first_seen, max(scored_ts AT TIME ZONE 'UTC') AS last_seen,
       count(DISTINCT CAST(scored_ts AT TIME ZONE 'UTC' AS DATE)) AS n_days
FROM prediction_history GROUP BY prediction
