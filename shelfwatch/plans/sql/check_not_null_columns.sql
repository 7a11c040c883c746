WITH n AS (
  SELECT 'fact_sessions' AS table_name, 'session_id' AS column_name, count(*) FILTER (WHERE session_id IS NULL) AS null_rows FROM fct_sessions
  UNION ALL SELECT 'fact_sessions', 'child_id', count(*) FILTER (WHERE child_id IS NULL) FROM fct_sessions
  UNION ALL SELECT 'fact_sessions', 'minutes_read', count(*) FILTER (WHERE minutes_read IS NULL) FROM fct_sessions
  UNION ALL SELECT 'fact_sessions', 'checked_out_at', count(*) FILTER (WHERE checked_out_at IS NULL) FROM fct_sessions
  UNION ALL SELECT 'fact_sessions', 'checked_in_at', count(*) FILTER (WHERE checked_in_at IS NULL) FROM fct_sessions
  UNION ALL SELECT 'dim_books', 'book_genre', count(*) FILTER (WHERE book_genre IS NULL) FROM dim_bk
  UNION ALL SELECT 'dim_books', 'book_title', count(*) FILTER (WHERE book_title IS NULL) FROM dim_bk
  UNION ALL SELECT 'dim_books', 'book_key', count(*) FILTER (WHERE book_key IS NULL) FROM dim_bk
  UNION ALL SELECT 'fact_session_books', 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM fsb
  UNION ALL SELECT 'fact_session_books', 'book_key', count(*) FILTER (WHERE book_key IS NULL) FROM fsb
  UNION ALL SELECT 'monthly_scores', 'child_id', count(*) FILTER (WHERE child_id IS NULL) FROM scores
  UNION ALL SELECT 'monthly_scores', 'parish', count(*) FILTER (WHERE parish IS NULL) FROM scores
  UNION ALL SELECT 'monthly_scores', 'total_score', count(*) FILTER (WHERE total_score IS NULL) FROM scores
  UNION ALL SELECT 'monthly_scores', 'score_month', count(*) FILTER (WHERE score_month IS NULL) FROM scores
  UNION ALL SELECT 'monthly_rankings', 'child_id', count(*) FILTER (WHERE child_id IS NULL) FROM rankings
  UNION ALL SELECT 'monthly_rankings', 'parish', count(*) FILTER (WHERE parish IS NULL) FROM rankings
  UNION ALL SELECT 'monthly_rankings', 'age_bracket', count(*) FILTER (WHERE age_bracket IS NULL) FROM rankings
  UNION ALL SELECT 'monthly_rankings', 'parish_rank', count(*) FILTER (WHERE parish_rank IS NULL) FROM rankings
  UNION ALL SELECT 'monthly_rankings', 'repeat_eligible', count(*) FILTER (WHERE repeat_eligible IS NULL) FROM rankings
  UNION ALL SELECT 'monthly_rankings', 'total_score', count(*) FILTER (WHERE total_score IS NULL) FROM rankings
  UNION ALL SELECT 'anomaly_report', 'partition_dt', count(*) FILTER (WHERE partition_dt IS NULL) FROM anomalies
  UNION ALL SELECT 'anomaly_report', 'branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM anomalies
  UNION ALL SELECT 'anomaly_report', 'flag_type', count(*) FILTER (WHERE flag_type IS NULL) FROM anomalies
  UNION ALL SELECT 'anomaly_report', 'notes', count(*) FILTER (WHERE notes IS NULL) FROM anomalies
)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM n
