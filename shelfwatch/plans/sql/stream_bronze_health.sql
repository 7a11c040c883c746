SELECT * FROM bronze_health
