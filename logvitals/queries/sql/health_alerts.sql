-- uses: gold_service_health
SELECT service, minute_bucket, if(degraded, 'firing', 'resolved') AS transition, request_count, error_rate,
       p95_latency_ms,
       if(degraded, NULL, date_diff('minute', lag(minute_bucket) OVER in_time, minute_bucket)) AS open_minutes
FROM (
    SELECT *, 5 * error_count >= request_count AS degraded
    FROM gold_service_health
    QUALIFY degraded <> lag(degraded, 1, false) OVER (PARTITION BY service ORDER BY minute_bucket)
)
WINDOW in_time AS (PARTITION BY service ORDER BY minute_bucket)
