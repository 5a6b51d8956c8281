WITH d AS (SELECT DISTINCT * FROM prediction_history), c AS (SELECT * FROM d WHERE regexp_full_match(prediction, '[0-9]+')),
a AS (SELECT prediction, count(*) / sum(count(*)) OVER () AS share FROM c
      WHERE request_ts >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND request_ts < TIMESTAMPTZ '2026-03-23 00:00:00+00' GROUP BY 1),
b AS (SELECT prediction, count(*) / sum(count(*)) OVER () AS share FROM c
      WHERE request_ts >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND request_ts < TIMESTAMPTZ '2026-03-30 00:00:00+00' GROUP BY 1),
m AS (SELECT coalesce(a.prediction, b.prediction) AS prediction, coalesce(a.share, 0) AS share_before,
             coalesce(b.share, 0) AS share_after, coalesce(b.share, 0) - coalesce(a.share, 0) AS share_change
      FROM a FULL OUTER JOIN b ON a.prediction = b.prediction)
SELECT CAST(row_number() OVER (ORDER BY abs(share_change) DESC, prediction) AS INTEGER) AS rank,
       prediction, share_before, share_after, share_change
FROM m ORDER BY abs(share_change) DESC, prediction LIMIT 10
