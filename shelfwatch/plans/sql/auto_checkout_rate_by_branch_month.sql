SELECT branch_id, CAST(date_trunc('month', checked_in_at) AS DATE) AS month, count(*) AS sessions,
       count(*) FILTER (WHERE is_auto_checkout) AS auto_sessions,
       count(*) FILTER (WHERE is_auto_checkout IS NULL) AS unknown_flag_sessions,
       (count(*) FILTER (WHERE is_auto_checkout))::DOUBLE / count(*) AS auto_rate
FROM fct_sessions GROUP BY 1, 2
