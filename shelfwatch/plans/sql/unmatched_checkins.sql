SELECT payload.session_id AS session_id, max(payload.child_id) AS child_id,
       count(*) AS checkin_rows, min(dt) AS first_dt
FROM bronze_checkouts_raw r
WHERE event_type = 'checkin' AND payload.session_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bronze_checkouts_raw o WHERE o.event_type = 'checkout'
                  AND o.payload.session_id = r.payload.session_id)
GROUP BY payload.session_id
