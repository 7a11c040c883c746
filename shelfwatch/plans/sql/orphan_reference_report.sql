SELECT 'branch_id' AS reference, branch_id AS missing_value, count(*) AS sessions,
       min(partition_dt) AS first_dt, max(partition_dt) AS last_dt
FROM fct_sessions f WHERE NOT EXISTS (SELECT 1 FROM dim_branches d WHERE d.branch_id = f.branch_id)
GROUP BY branch_id
UNION ALL
SELECT 'child_id', child_id, count(*), min(partition_dt), max(partition_dt)
FROM fct_sessions f WHERE NOT EXISTS (SELECT 1 FROM children_dim c WHERE c.child_id = f.child_id)
GROUP BY child_id
