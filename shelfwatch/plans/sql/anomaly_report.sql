SELECT * FROM anomalies
ORDER BY partition_dt DESC NULLS LAST, flag_type ASC NULLS LAST, branch_name ASC NULLS LAST
