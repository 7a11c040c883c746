SELECT parish, age_bracket, score_month, child_id, date_of_birth, total_score
FROM (SELECT *, max(total_score) OVER (PARTITION BY parish, age_bracket, score_month) AS top
      FROM rankings_per_month WHERE repeat_eligible)
WHERE total_score = top
