WITH counted AS (
  SELECT f.branch_id, CAST(date_trunc('month', CAST(f.partition_dt AS DATE)) AS DATE) AS month,
         b.book_genre AS genre, count(*) AS books
  FROM fsb_dedup f LEFT JOIN dim_bk b ON b.book_key = f.book_key GROUP BY 1, 2, 3
)
SELECT branch_id, month, genre, books,
       books::DOUBLE / sum(books) OVER (PARTITION BY branch_id, month) AS share
FROM counted
