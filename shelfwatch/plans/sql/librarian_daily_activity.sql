SELECT partition_dt, librarian_id, count(*) AS sessions, count(DISTINCT child_id) AS readers,
       CAST(sum(minutes_read) AS BIGINT) AS total_minutes_read,
       count(*) FILTER (WHERE is_auto_checkout) AS auto_checkout_sessions
FROM fct_sessions GROUP BY partition_dt, librarian_id
