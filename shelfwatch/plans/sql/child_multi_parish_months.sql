SELECT child_id, score_month, count(*) AS rows,
       list_sort(list_distinct(list(parish) FILTER (WHERE parish IS NOT NULL))) AS parishes,
       list_sort(list_distinct(list(date_of_birth) FILTER (WHERE date_of_birth IS NOT NULL))) AS birth_dates
FROM metrics GROUP BY child_id, score_month HAVING count(*) > 1
