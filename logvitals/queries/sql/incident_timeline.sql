-- uses: incident_windows
WITH steps AS (
    SELECT service, start_minute, start_minute + to_minutes(step) AS minute_bucket, step::INT AS minute_offset
    FROM (SELECT *, unnest(range(-1, minute_count)) AS step FROM incident_windows)
)
SELECT steps.*, coalesce(g.request_count, 0) AS request_count, coalesce(g.error_count, 0) AS error_count,
       coalesce(g.error_rate, 0) AS error_rate, p95_latency_ms,
       (sum(if(minute_offset < 0, 0, g.error_count))
           OVER (PARTITION BY service, start_minute ORDER BY minute_offset))::BIGINT AS cumulative_errors
FROM steps LEFT JOIN gold_service_health g USING (service, minute_bucket)
