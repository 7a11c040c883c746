SELECT book_key, count(DISTINCT book_title) AS variants,
       list_sort(list_distinct(list(book_title))) AS titles, count(*) AS occurrences
FROM book_rows GROUP BY book_key HAVING count(DISTINCT book_title) >= 2
