WITH counted AS (
  SELECT d.parish, CAST(date_trunc('month', CAST(f.partition_dt AS DATE)) AS DATE) AS month, f.book_key,
         count(DISTINCT f.session_id) AS sessions
  FROM fsb_dedup f JOIN dim_branches d ON d.branch_id = f.branch_id
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT c.*, 1 + (SELECT count(*) FROM counted o WHERE o.parish IS NOT DISTINCT FROM c.parish
                   AND o.month = c.month AND o.sessions > c.sessions) AS title_rank
  FROM counted c
)
SELECT r.parish, r.month, r.book_key, b.book_title, r.sessions, r.title_rank
FROM ranked r LEFT JOIN dim_bk b ON b.book_key = r.book_key
WHERE r.title_rank <= 10
