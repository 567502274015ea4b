-- uses: accepted_requests, request_copies
WITH copies AS MATERIALIZED (
    SELECT service, date_trunc('minute', event_ts) AS minute_bucket, status_code, latency_ms, landed_at,
           lead(landed_at) OVER (PARTITION BY event_id ORDER BY landed_at, raw_payload) AS replaced_at
    FROM request_copies
), health AS (
    SELECT request_id, names, service, minute_bucket, count(*) AS requests,
           count(*) FILTER (status_code >= 500) AS errors, quantile_cont(latency_ms, 0.95) AS p95
    FROM accepted_requests JOIN copies ON minute_bucket BETWEEN since AND asked_at
    WHERE landed_at <= asked_at AND coalesce(replaced_at > asked_at, true)
      AND (coalesce(len(services), 0) = 0 OR list_contains(services, service))
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (names)
FROM (
    SELECT request_id, names, if('service' IN names, h.service, NULL) AS service,
           if('minute_bucket' IN names, h.minute_bucket, NULL) AS minute_bucket,
           unnest(['total_requests', 'total_errors', 'avg_error_rate', 'worst_p95_latency']) AS metric_name,
           unnest([sum(requests), sum(errors), avg(errors / requests), max(p95)]) AS metric_value
    FROM health h
    GROUP BY 1, 2, 3, 4
)
WHERE metric_name IN names
