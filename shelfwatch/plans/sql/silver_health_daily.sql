WITH bronze AS (
  SELECT dt AS partition_dt, count(*) AS bronze_checkout_events,
         count(*) FILTER (WHERE payload.checked_in_at IS NULL) AS bronze_missing_checkin_time,
         count(*) FILTER (WHERE payload.checked_out_at IS NULL) AS bronze_missing_checkout_time,
         count(*) FILTER (WHERE payload.checked_out_at < payload.checked_in_at) AS bronze_checkout_before_checkin
  FROM bronze_checkouts_raw WHERE event_type = 'checkout' GROUP BY dt
),
silver AS (SELECT partition_dt, count(DISTINCT session_id) AS n FROM fct_sessions GROUP BY partition_dt),
bridge AS (SELECT partition_dt, count(*) AS n, count(DISTINCT session_id) AS s FROM fsb GROUP BY partition_dt)
SELECT b.partition_dt, b.bronze_checkout_events, coalesce(s.n, 0) AS silver_sessions,
       b.bronze_checkout_events - coalesce(s.n, 0) AS events_dropped_in_silver,
       b.bronze_missing_checkin_time, b.bronze_missing_checkout_time, b.bronze_checkout_before_checkin,
       coalesce(k.n, 0) AS silver_session_book_rows, coalesce(k.s, 0) AS silver_sessions_with_books
FROM bronze b LEFT JOIN silver s ON s.partition_dt = b.partition_dt
LEFT JOIN bridge k ON k.partition_dt = b.partition_dt
ORDER BY b.partition_dt DESC
