WITH l AS (SELECT * FROM label_stats WHERE regexp_full_match(prediction, '[0-9]+')),
t AS (SELECT sum(count) AS total FROM l)
SELECT prediction, count, count / total AS share, CASE WHEN count <> 0 THEN acc_score / count END AS avg_confidence
FROM l, t
WHERE count / total >= 0.01 AND CASE WHEN count <> 0 THEN acc_score / count END < 43
