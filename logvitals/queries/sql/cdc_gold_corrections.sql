-- uses: cdc_merge_silver, gold_service_health
WITH corrected AS (
    SELECT service, date_trunc('minute', event_ts) AS minute_bucket, count(*) AS request_count,
           count(*) FILTER (status_code >= 500) AS error_count, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
    FROM cdc_merge_silver
    GROUP BY 1, 2
)
SELECT service, minute_bucket,
       CASE WHEN o.request_count IS NULL THEN 'insert' WHEN n.request_count IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       o.request_count AS old_request_count, n.request_count AS new_request_count,
       o.error_count AS old_error_count, n.error_count AS new_error_count,
       o.p95_latency_ms AS old_p95_latency_ms, n.p95_latency_ms AS new_p95_latency_ms
FROM gold_service_health o FULL JOIN corrected n USING (service, minute_bucket)
WHERE o.request_count IS DISTINCT FROM n.request_count OR o.error_count IS DISTINCT FROM n.error_count
   OR round(o.p95_latency_ms, 2) IS DISTINCT FROM round(n.p95_latency_ms, 2)
