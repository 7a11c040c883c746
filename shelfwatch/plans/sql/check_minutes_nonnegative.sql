SELECT session_id, child_id, minutes_read FROM fct_sessions WHERE minutes_read < 0
