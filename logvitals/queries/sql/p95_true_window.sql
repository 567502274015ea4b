-- uses: snapshot_events
SELECT service, count(*) AS request_count, count(*) FILTER (status_code >= 500) AS error_count,
       error_count / request_count AS error_rate, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM snapshot_events
WHERE minute_bucket >= TIMESTAMPTZ '2026-03-03 00:12:30+00' - INTERVAL 5 MINUTE
GROUP BY service
