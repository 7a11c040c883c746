SELECT partition_dt, source_system, schema_version, count(*) AS checkouts,
       count(*) FILTER (WHERE minutes_read > span) AS minutes_exceed_span,
       count(*) FILTER (WHERE span = 0) AS zero_length,
       avg(span) AS mean_span_minutes
FROM (SELECT *, (epoch_us(checked_out_at) - epoch_us(checked_in_at)) / 60000000.0 AS span FROM stg_checkouts)
GROUP BY 1, 2, 3
