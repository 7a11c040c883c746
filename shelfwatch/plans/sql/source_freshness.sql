SELECT newest_dt, age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT max(CAST(dt AS DATE)) AS newest_dt,
             CAST(epoch(TIMESTAMP '2026-01-01 06:00:00') - epoch(CAST(max(CAST(dt AS DATE)) AS TIMESTAMP)) AS DOUBLE) / 3600.0 AS age_hours
      FROM bronze_checkouts_raw)
