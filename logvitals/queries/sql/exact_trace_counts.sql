-- uses: silver_service_events
SELECT service, date_trunc('hour', event_ts) AS hour_bucket, count(*) AS event_count,
       count(DISTINCT trace_id) AS trace_count,
       count(DISTINCT trace_id) FILTER (status_code >= 500) AS failed_trace_count
FROM silver_service_events
WHERE trace_id <> '00000000-0000-0000-0000-000000000000'
GROUP BY GROUPING SETS ((service, hour_bucket), (hour_bucket))
