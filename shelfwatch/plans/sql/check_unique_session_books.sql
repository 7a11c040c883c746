SELECT session_id, book_key, count(*) AS rows FROM fsb GROUP BY session_id, book_key HAVING count(*) > 1
