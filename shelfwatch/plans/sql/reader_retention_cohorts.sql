WITH active AS (
  SELECT DISTINCT child_id, CAST(date_trunc('month', checked_in_at) AS DATE) AS month
  FROM fct_sessions WHERE child_id IS NOT NULL
),
cohort AS (SELECT child_id, min(month) AS cohort_month FROM active GROUP BY child_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_readers, any_value(s.cohort_size) AS cohort_size,
       count(*)::DOUBLE / any_value(s.cohort_size) AS retention
FROM active a JOIN cohort c ON c.child_id = a.child_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
