-- uses: typed_payloads, decoded_records
WITH copies AS (
    FROM (SELECT raw_payload, landed_at FROM log_deliveries UNION SELECT raw_payload, appended_at FROM decoded_records)
    JOIN typed_payloads USING (raw_payload)
    WHERE reason IS NULL
)
SELECT service, date_trunc('minute', event_ts) AS minute_bucket, count(*) AS request_count,
       count(*) FILTER (status_code >= 500) AS error_count, error_count / request_count AS error_rate,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM (
    FROM copies
    WHERE log_level <> 'HEARTBEAT'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, raw_payload DESC) = 1
)
GROUP BY 1, 2
