SELECT * FROM fct_sessions
