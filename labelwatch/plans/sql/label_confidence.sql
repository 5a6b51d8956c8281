SELECT prediction, CASE WHEN count <> 0 THEN acc_score / count END AS avg_confidence FROM label_stats
