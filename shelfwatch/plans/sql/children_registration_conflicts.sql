SELECT child_id, count(*) AS registrations,
       count(DISTINCT coalesce(parish, chr(1) || 'null') || chr(0) || coalesce(date_of_birth, chr(1) || 'null')) AS versions,
       list_sort(list_distinct(list(parish) FILTER (WHERE parish IS NOT NULL))) AS parishes
FROM children_dim WHERE child_id IS NOT NULL GROUP BY child_id
HAVING count(DISTINCT coalesce(parish, chr(1) || 'null') || chr(0) || coalesce(date_of_birth, chr(1) || 'null')) >= 2
