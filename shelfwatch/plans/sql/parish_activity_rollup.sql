WITH s AS (
  SELECT f.branch_id, f.child_id, f.minutes_read, d.parish,
         CAST(date_trunc('month', CAST(f.partition_dt AS DATE)) AS DATE) AS month
  FROM fct_sessions f LEFT JOIN dim_branches d ON d.branch_id = f.branch_id
)
SELECT 'branch' AS grouping_level, parish, branch_id, month, count(*) AS sessions,
       count(DISTINCT child_id) AS readers, CAST(sum(minutes_read) AS BIGINT) AS minutes
FROM s GROUP BY parish, branch_id, month
UNION ALL
SELECT 'parish', parish, NULL, month, count(*), count(DISTINCT child_id), CAST(sum(minutes_read) AS BIGINT)
FROM s GROUP BY parish, month
UNION ALL
SELECT 'month', NULL, NULL, month, count(*), count(DISTINCT child_id), CAST(sum(minutes_read) AS BIGINT)
FROM s GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), count(DISTINCT child_id), CAST(sum(minutes_read) AS BIGINT) FROM s
