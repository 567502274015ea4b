-- uses: typed_deliveries
SELECT event_id, event_ts, service, log_level, status_code, latency_ms, endpoint, region, trace_id, dependency,
       message, landed_at
FROM typed_deliveries
