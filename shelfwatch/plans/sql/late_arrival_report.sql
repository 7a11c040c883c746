WITH r AS (
  SELECT dt, event_type,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN CAST(try_cast(substr(t, 1, 10) || ' ' || substr(t, 12, 8) AS TIMESTAMP) AS DATE) END AS ev
  FROM (SELECT dt, event_type,
               CASE event_type WHEN 'checkout' THEN payload.checked_out_at
                               WHEN 'checkin' THEN payload.checked_in_at END AS t
        FROM bronze_checkouts_raw)
)
SELECT dt AS partition_dt, count(*) AS events, count(ev) AS dated_events,
       count(*) FILTER (WHERE ev < CAST(dt AS DATE)) AS late_events,
       CAST(max(CAST(dt AS DATE) - ev) FILTER (WHERE ev < CAST(dt AS DATE)) AS INTEGER) AS max_lag_days,
       avg(CAST(dt AS DATE) - ev) FILTER (WHERE ev < CAST(dt AS DATE)) AS mean_lag_days
FROM r GROUP BY dt
