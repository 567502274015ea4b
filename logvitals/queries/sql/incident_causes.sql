-- uses: incident_events
SELECT service, start_minute,
       (row_number() OVER (
           PARTITION BY service, start_minute
           ORDER BY error_count DESC, event_count DESC, dependency NULLS LAST, message NULLS LAST
       ))::INT AS cause_rank,
       dependency, message, event_count, error_count, first_seen
FROM (
    SELECT service, start_minute, dependency, message, count(*) AS event_count,
           count(*) FILTER (status_code >= 500) AS error_count, min(event_ts) AS first_seen
    FROM incident_events
    WHERE status_code >= 500 OR dependency IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
