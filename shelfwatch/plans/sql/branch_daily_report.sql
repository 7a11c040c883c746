SELECT * FROM branch_daily ORDER BY partition_dt DESC NULLS LAST, total_sessions DESC NULLS LAST
