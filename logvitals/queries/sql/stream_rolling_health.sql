-- uses: on_time_events
SELECT service, window_start, count(*) AS request_count, count(*) FILTER (status_code >= 500) AS error_count,
       error_count / request_count AS error_rate, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM (SELECT *, date_trunc('minute', event_ts) - to_minutes(unnest(range(5))) AS window_start FROM on_time_events)
WHERE window_start + INTERVAL 5 MINUTE <= final_through
GROUP BY 1, 2
