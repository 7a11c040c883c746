SELECT session_id, count(*) AS rows FROM fct_sessions WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(*) > 1
