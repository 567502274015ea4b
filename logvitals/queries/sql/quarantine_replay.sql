-- uses: typed_deliveries, json_objects
WITH copies AS (
    SELECT * REPLACE (coalesce(latency_ms, repaired) AS latency_ms)
    FROM (
        SELECT *, TRY_CAST(regexp_extract(doc ->> 'latency_ms', '^([0-9]+)ms$', 1) AS INTEGER) AS repaired
        FROM typed_deliveries JOIN json_objects USING (raw_payload)
    )
    WHERE reason IS NULL OR reason = 'bad_latency_ms' AND repaired IS NOT NULL
)
SELECT service, date_trunc('minute', event_ts) AS minute_bucket, count(*) AS request_count,
       count(*) FILTER (status_code >= 500) AS error_count, error_count / request_count AS error_rate,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, count(reason) AS recovered_count
FROM (
    FROM copies
    WHERE log_level <> 'HEARTBEAT'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, raw_payload DESC) = 1
)
GROUP BY 1, 2
