SELECT parish, age_bracket, score_month, count(*) AS rank1_count FROM rankings WHERE parish_rank = 1
GROUP BY parish, age_bracket, score_month HAVING count(*) > 1
