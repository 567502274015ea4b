-- uses: incident_events
SELECT service, start_minute, count(*) AS request_count, count(*) FILTER (status_code >= 500) AS error_count,
       (SELECT max(p95_latency_ms) FROM incident_minutes m
        WHERE m.service = e.service AND m.start_minute = e.start_minute) AS worst_p95_latency_ms,
       list_sort(list_distinct(list(endpoint) FILTER (status_code >= 500))) AS endpoints,
       list_sort(list_distinct(list(region) FILTER (status_code >= 500))) AS regions,
       count(DISTINCT trace_id) FILTER (status_code >= 500 AND trace_id <> '00000000-0000-0000-0000-000000000000')
           AS failed_traces
FROM incident_events e
GROUP BY 1, 2
