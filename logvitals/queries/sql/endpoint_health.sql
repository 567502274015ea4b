-- uses: silver_service_events
SELECT *, error_count / greatest(sum(error_count) OVER (PARTITION BY service, hour_bucket), 1) AS error_share
FROM (
    SELECT service, endpoint, date_trunc('hour', event_ts) AS hour_bucket, count(*) AS request_count,
           count(*) FILTER (status_code BETWEEN 200 AND 399) AS success_count,
           count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_error_count,
           count(*) FILTER (status_code >= 500) AS error_count,
           request_count - success_count - client_error_count - error_count AS other_count,
           quantile_cont(latency_ms, 0.5) AS p50_latency_ms, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
    FROM silver_service_events
    GROUP BY 1, 2, 3
)
