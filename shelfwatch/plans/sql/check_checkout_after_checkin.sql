SELECT session_id, checked_in_at, checked_out_at FROM fct_sessions WHERE checked_out_at < checked_in_at
