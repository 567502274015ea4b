-- uses: silver_service_events
SELECT service, date_trunc('hour', event_ts) AS hour_bucket,
       (row_number() OVER (PARTITION BY service, hour_bucket ORDER BY latency_ms DESC, event_ts, event_id))::INT
           AS slow_rank,
       event_id, event_ts, latency_ms, status_code, endpoint, trace_id
FROM silver_service_events
WHERE latency_ms IS NOT NULL
QUALIFY slow_rank <= 3
