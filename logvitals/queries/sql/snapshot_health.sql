-- uses: snapshot_events
SELECT service, minute_bucket, count(*) AS request_count, count(*) FILTER (status_code >= 500) AS error_count,
       error_count / request_count AS error_rate, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM snapshot_events
GROUP BY 1, 2
