SELECT child_id, parish, score_month, total_score FROM scores WHERE total_score < 0 OR total_score > 100
