-- uses: accepted_requests, gold_service_health
SELECT * EXCLUDE (names)
FROM (
    SELECT request_id, names, if('service' IN names, g.service, NULL) AS service,
           if('minute_bucket' IN names, g.minute_bucket, NULL) AS minute_bucket,
           unnest(['total_requests', 'total_errors', 'avg_error_rate', 'worst_p95_latency']) AS metric_name,
           unnest([sum(request_count), sum(error_count), avg(error_rate), max(p95_latency_ms)]) AS metric_value
    FROM accepted_requests JOIN gold_service_health g ON g.minute_bucket BETWEEN since AND asked_at
    WHERE coalesce(len(services), 0) = 0 OR list_contains(services, g.service)
    GROUP BY 1, 2, 3, 4
)
WHERE metric_name IN names
