SELECT dt AS partition_dt, envelope.source_system AS source_system,
       envelope.schema_version AS schema_version, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'checkout') AS checkout_events,
       count(*) FILTER (WHERE envelope.event_id IS NULL) AS missing_event_id
FROM bronze_checkouts_raw GROUP BY ALL
