SELECT * FROM bronze_health ORDER BY partition_dt DESC
