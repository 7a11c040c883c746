WITH best AS (
  SELECT parish, score_month, child_id, max(total_score) AS score
  FROM scores_dedup WHERE child_id IS NOT NULL GROUP BY 1, 2, 3
),
counted AS (
  SELECT parish, score_month,
         CASE WHEN score >= 75 THEN '75-100' WHEN score >= 50 THEN '50-75'
              WHEN score >= 25 THEN '25-50' WHEN score >= 0 THEN '0-25' END AS band,
         count(*) AS readers
  FROM best GROUP BY 1, 2, 3
)
SELECT parish, score_month, band, readers,
       readers::DOUBLE / sum(readers) OVER (PARTITION BY parish, score_month) AS share
FROM counted
