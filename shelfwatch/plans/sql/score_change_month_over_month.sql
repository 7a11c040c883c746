WITH best AS (
  SELECT child_id, score_month, max(total_score) AS total_score
  FROM scores WHERE child_id IS NOT NULL GROUP BY child_id, score_month
)
SELECT b.child_id, b.score_month, b.total_score, p.total_score AS previous_score,
       b.total_score - p.total_score AS change
FROM best b LEFT JOIN best p
  ON p.child_id = b.child_id AND p.score_month = CAST(b.score_month - INTERVAL 1 MONTH AS DATE)
