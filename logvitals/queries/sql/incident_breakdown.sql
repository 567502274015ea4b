-- uses: incident_windows
SELECT service, start_minute, attribute, attribute_value, count(*) FILTER (inside) AS request_count,
       count(*) FILTER (inside AND status_code >= 500) AS error_count, error_count / request_count AS error_rate,
       count(*) FILTER (NOT inside) AS baseline_requests,
       count(*) FILTER (NOT inside AND status_code >= 500) AS baseline_errors,
       baseline_errors / nullif(baseline_requests, 0) AS baseline_error_rate
FROM (
    SELECT e.service, start_minute, status_code, event_ts >= start_minute AS inside,
           unnest(['region', 'endpoint']) AS attribute, unnest([region, endpoint]) AS attribute_value
    FROM silver_service_events e
    JOIN incident_windows i ON e.service = i.service
     AND event_ts >= start_minute - INTERVAL 15 MINUTE AND event_ts < end_minute + INTERVAL 1 MINUTE
)
GROUP BY 1, 2, 3, 4
HAVING bool_or(inside)
