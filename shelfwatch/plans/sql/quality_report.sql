WITH nn AS (
  SELECT 'not_null:fact_sessions.session_id' AS assertion, count(*) FILTER (WHERE session_id IS NULL) AS failures FROM fct_sessions
  UNION ALL SELECT 'not_null:fact_sessions.child_id', count(*) FILTER (WHERE child_id IS NULL) FROM fct_sessions
  UNION ALL SELECT 'not_null:fact_sessions.minutes_read', count(*) FILTER (WHERE minutes_read IS NULL) FROM fct_sessions
  UNION ALL SELECT 'not_null:fact_sessions.checked_out_at', count(*) FILTER (WHERE checked_out_at IS NULL) FROM fct_sessions
  UNION ALL SELECT 'not_null:fact_sessions.checked_in_at', count(*) FILTER (WHERE checked_in_at IS NULL) FROM fct_sessions
  UNION ALL SELECT 'not_null:dim_books.book_genre', count(*) FILTER (WHERE book_genre IS NULL) FROM dim_bk
  UNION ALL SELECT 'not_null:dim_books.book_title', count(*) FILTER (WHERE book_title IS NULL) FROM dim_bk
  UNION ALL SELECT 'not_null:dim_books.book_key', count(*) FILTER (WHERE book_key IS NULL) FROM dim_bk
  UNION ALL SELECT 'not_null:fact_session_books.session_id', count(*) FILTER (WHERE session_id IS NULL) FROM fsb
  UNION ALL SELECT 'not_null:fact_session_books.book_key', count(*) FILTER (WHERE book_key IS NULL) FROM fsb
  UNION ALL SELECT 'not_null:monthly_scores.child_id', count(*) FILTER (WHERE child_id IS NULL) FROM scores
  UNION ALL SELECT 'not_null:monthly_scores.parish', count(*) FILTER (WHERE parish IS NULL) FROM scores
  UNION ALL SELECT 'not_null:monthly_scores.total_score', count(*) FILTER (WHERE total_score IS NULL) FROM scores
  UNION ALL SELECT 'not_null:monthly_scores.score_month', count(*) FILTER (WHERE score_month IS NULL) FROM scores
  UNION ALL SELECT 'not_null:monthly_rankings.child_id', count(*) FILTER (WHERE child_id IS NULL) FROM rankings
  UNION ALL SELECT 'not_null:monthly_rankings.parish', count(*) FILTER (WHERE parish IS NULL) FROM rankings
  UNION ALL SELECT 'not_null:monthly_rankings.age_bracket', count(*) FILTER (WHERE age_bracket IS NULL) FROM rankings
  UNION ALL SELECT 'not_null:monthly_rankings.parish_rank', count(*) FILTER (WHERE parish_rank IS NULL) FROM rankings
  UNION ALL SELECT 'not_null:monthly_rankings.repeat_eligible', count(*) FILTER (WHERE repeat_eligible IS NULL) FROM rankings
  UNION ALL SELECT 'not_null:monthly_rankings.total_score', count(*) FILTER (WHERE total_score IS NULL) FROM rankings
  UNION ALL SELECT 'not_null:anomaly_report.partition_dt', count(*) FILTER (WHERE partition_dt IS NULL) FROM anomalies
  UNION ALL SELECT 'not_null:anomaly_report.branch_id', count(*) FILTER (WHERE branch_id IS NULL) FROM anomalies
  UNION ALL SELECT 'not_null:anomaly_report.flag_type', count(*) FILTER (WHERE flag_type IS NULL) FROM anomalies
  UNION ALL SELECT 'not_null:anomaly_report.notes', count(*) FILTER (WHERE notes IS NULL) FROM anomalies
  UNION ALL SELECT 'unique:fact_sessions.session_id', count(*) FROM (SELECT session_id FROM fct_sessions WHERE session_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'unique:dim_books.book_key', count(*) FROM (SELECT book_key FROM dim_bk WHERE book_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'unique_combination:fact_session_books', count(*) FROM (SELECT session_id, book_key FROM fsb GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'accepted_values:anomaly_report.flag_type', count(DISTINCT flag_type) FROM anomalies WHERE flag_type NOT IN ('SPIKE', 'SILENCE', 'CHILD_CONCENTRATION')
  UNION ALL SELECT 'accepted_values:monthly_rankings.age_bracket', count(DISTINCT age_bracket) FROM rankings WHERE age_bracket NOT IN ('Primary', 'Secondary', 'Unknown')
  UNION ALL SELECT 'minutes_nonnegative', count(*) FROM fct_sessions WHERE minutes_read < 0
  UNION ALL SELECT 'scores_in_range', count(*) FROM scores WHERE total_score < 0 OR total_score > 100
  UNION ALL SELECT 'checkout_after_checkin', count(*) FROM fct_sessions WHERE checked_out_at < checked_in_at
  UNION ALL SELECT 'no_blank_titles', count(*) FROM dim_bk WHERE trim(book_title, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = ''
  UNION ALL SELECT 'single_rank_one', count(*) FROM (SELECT 1 FROM rankings WHERE parish_rank = 1 GROUP BY parish, age_bracket, score_month HAVING count(*) > 1)
)
SELECT assertion, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM nn
