-- uses: gold_service_health
WITH readings AS (
    SELECT rule_id, g.service, minute_bucket, threshold, greatest(for_minutes, 1) AS needed,
           CASE fact_name
               WHEN 'request_count' THEN request_count WHEN 'error_count' THEN error_count
               WHEN 'error_rate' THEN error_rate WHEN 'p95_latency_ms' THEN round(p95_latency_ms, 2)
           END AS reading
    FROM gold_service_health g JOIN alert_rules r ON r.service IS NULL OR r.service = g.service
), breaches AS (
    SELECT *, minute_bucket - to_minutes(row_number() OVER (PARTITION BY rule_id, service ORDER BY minute_bucket))
                  AS island
    FROM readings
    WHERE reading >= threshold
)
SELECT rule_id, service, min(minute_bucket) AS start_minute, max(minute_bucket) AS end_minute,
       list(minute_bucket ORDER BY minute_bucket)[needed] AS fired_minute, max(reading) AS peak_value
FROM breaches
GROUP BY rule_id, service, island, needed
HAVING count(*) >= needed
