WITH usage AS (
  SELECT branch_id, CAST(date_trunc('month', CAST(partition_dt AS DATE)) AS DATE) AS month,
         count(*) AS sessions, count(DISTINCT child_id) AS readers, CAST(sum(minutes_read) AS BIGINT) AS minutes
  FROM fct_sessions GROUP BY 1, 2
),
flags AS (
  SELECT branch_id, CAST(date_trunc('month', CAST(partition_dt AS DATE)) AS DATE) AS month,
         count(*) FILTER (WHERE flag_type = 'SPIKE') AS spike_days,
         count(*) FILTER (WHERE flag_type = 'SILENCE') AS silence_days,
         count(*) FILTER (WHERE flag_type = 'CHILD_CONCENTRATION') AS concentration_flags
  FROM anomalies GROUP BY 1, 2
)
SELECT u.branch_id, u.month, d.branch_name, u.sessions, u.readers, u.minutes,
       coalesce(f.spike_days, 0) AS spike_days, coalesce(f.silence_days, 0) AS silence_days,
       coalesce(f.concentration_flags, 0) AS concentration_flags
FROM usage u
LEFT JOIN flags f ON f.branch_id IS NOT DISTINCT FROM u.branch_id AND f.month = u.month
LEFT JOIN dim_branches d ON d.branch_id = u.branch_id
