-- uses: gold_service_health
WITH timed AS (
    SELECT service, minute_bucket, round(p95_latency_ms, 2) AS p95 FROM gold_service_health WHERE p95 IS NOT NULL
)
SELECT a.service, a.minute_bucket, a.p95 AS p95_latency_ms, count(*)::INT AS history_count,
       median(b.p95) AS baseline_ms, if(baseline_ms > 0, a.p95 / baseline_ms, NULL) AS latency_ratio,
       coalesce(round(latency_ratio, 6) > 3, false) AS is_anomaly
FROM timed a
JOIN timed b ON a.service = b.service
 AND b.minute_bucket >= a.minute_bucket - INTERVAL 30 MINUTE AND b.minute_bucket < a.minute_bucket
GROUP BY 1, 2, 3
HAVING count(*) >= 10
