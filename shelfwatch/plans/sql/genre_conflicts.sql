SELECT r.book_key, list_sort(list_distinct(list(r.book_genre) FILTER (WHERE r.book_genre IS NOT NULL))) AS genres,
       any_value(d.book_genre) AS kept_genre
FROM book_rows r JOIN dim_bk d ON d.book_key = r.book_key
GROUP BY r.book_key HAVING count(DISTINCT r.book_genre) >= 2
