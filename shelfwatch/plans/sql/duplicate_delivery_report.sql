WITH co AS (SELECT * FROM bronze_checkouts_raw WHERE event_type = 'checkout'),
multi AS (
  SELECT payload.session_id AS session_id FROM co WHERE payload.session_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT envelope.event_id) >= 2
),
d AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT * FROM co) GROUP BY dt)
SELECT c.dt AS partition_dt, count(*) AS checkout_rows, count(*) - any_value(d.n) AS exact_repeats,
       count(DISTINCT c.payload.session_id) FILTER (WHERE c.payload.session_id IN (SELECT session_id FROM multi)) AS multi_event_sessions
FROM co c JOIN d ON d.dt = c.dt GROUP BY c.dt
