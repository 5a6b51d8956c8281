SELECT prediction, count, acc_score FROM label_stats
