SELECT prediction, count FROM label_stats
