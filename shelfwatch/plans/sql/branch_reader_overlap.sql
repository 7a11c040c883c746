SELECT child_id, CAST(date_trunc('month', CAST(partition_dt AS DATE)) AS DATE) AS month,
       count(DISTINCT branch_id) AS branch_count, list_sort(list_distinct(list(branch_id))) AS branches,
       count(*) AS sessions
FROM fct_sessions WHERE child_id IS NOT NULL AND branch_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT branch_id) >= 2
