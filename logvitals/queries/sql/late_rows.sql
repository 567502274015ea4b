-- uses: silver_service_events
SELECT service, date_trunc('minute', event_ts) AS minute_bucket, count(*) AS request_count,
       count(*) FILTER (late) AS late_count, count(*) FILTER (late AND failed = 1) AS late_errors,
       avg(failed) AS error_rate, avg(failed) FILTER (NOT late) AS on_time_error_rate, max(landed_at) AS complete_at
FROM (
    SELECT *, landed_at > event_ts + INTERVAL 60 SECOND AS late, if(status_code >= 500, 1, 0) AS failed
    FROM silver_service_events
)
GROUP BY 1, 2
HAVING late_count > 0
