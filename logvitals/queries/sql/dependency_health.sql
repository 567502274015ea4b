-- uses: silver_service_events
WITH hourly AS (SELECT *, date_trunc('hour', event_ts) AS hour_bucket FROM silver_service_events)
SELECT dependency, hour_bucket, count(*) AS event_count, count(*) FILTER (status_code >= 500) AS error_count,
       count(DISTINCT service) AS caller_count, quantile_cont(latency_ms, 0.95) AS p95_latency_ms,
       (SELECT c.service FROM hourly c WHERE c.dependency = e.dependency AND c.hour_bucket = e.hour_bucket
        GROUP BY c.service ORDER BY count(*) DESC, c.service LIMIT 1) AS top_caller,
       (SELECT avg(if(o.status_code >= 500, 1, 0)) FROM hourly o
        WHERE o.service = e.dependency AND o.hour_bucket = e.hour_bucket) AS own_error_rate
FROM hourly e
WHERE dependency IS NOT NULL
GROUP BY 1, 2
