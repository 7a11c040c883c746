SELECT book_key, count(*) AS rows FROM dim_bk WHERE book_key IS NOT NULL
GROUP BY book_key HAVING count(*) > 1
