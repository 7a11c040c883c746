SELECT 'fact_sessions' AS table_name, 'silver' AS layer, count(*) AS row_count FROM fct_sessions
UNION ALL SELECT 'dim_books', 'silver', count(*) FROM dim_bk
UNION ALL SELECT 'fact_session_books', 'silver', count(*) FROM fsb
UNION ALL SELECT 'monthly_scores', 'gold', count(*) FROM scores
UNION ALL SELECT 'monthly_rankings', 'gold', count(*) FROM rankings
