SELECT prediction, acc_score, printf('%10d', CAST(trunc(acc_score) AS BIGINT)) AS text FROM label_stats
