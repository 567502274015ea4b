-- uses: payload_fields
SELECT field_name, json_type, count(*) AS deliveries, count(DISTINCT service_tag) AS tag_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       field_name IN ('event_id', 'event_ts', 'service', 'level', 'status_code', 'latency_ms', 'endpoint', 'region',
                      'trace_id', 'dependency', 'message') AS is_known
FROM log_deliveries JOIN payload_fields USING (raw_payload)
GROUP BY 1, 2
