-- uses: silver_service_events
SELECT CASE grouping(service, region, hour_bucket)
           WHEN 0 THEN 'service_region_hour' WHEN 2 THEN 'service_hour' WHEN 4 THEN 'region_hour'
           WHEN 3 THEN 'service' WHEN 6 THEN 'hour' ELSE 'total'
       END AS grain,
       service, region, hour_bucket, count(*) AS request_count, count(*) FILTER (status_code >= 500) AS error_count,
       error_count / request_count AS error_rate, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM (SELECT *, date_trunc('hour', event_ts) AS hour_bucket FROM silver_service_events)
GROUP BY GROUPING SETS (
    (service, region, hour_bucket), (service, hour_bucket), (region, hour_bucket), (service), (hour_bucket), ()
)
HAVING count(*) > 0
