-- uses: silver_service_events
SELECT trace_id, count(*) AS event_count, count(*) FILTER (status_code >= 500) AS error_count,
       count(DISTINCT service) AS service_count, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       first(service ORDER BY event_ts, event_id) FILTER (status_code >= 500) AS origin_service,
       first(dependency ORDER BY event_ts, event_id) FILTER (status_code >= 500) AS origin_dependency,
       list_sort(list(DISTINCT service) FILTER (status_code >= 500)) AS failed_services
FROM silver_service_events
WHERE trace_id <> '00000000-0000-0000-0000-000000000000'
GROUP BY trace_id
HAVING error_count > 0
