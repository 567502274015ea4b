-- uses: incident_minutes
WITH RECURSIVE blames AS (
    SELECT service, minute_bucket, (
        SELECT dependency FROM silver_service_events e
        WHERE e.service = m.service AND date_trunc('minute', event_ts) = m.minute_bucket
          AND status_code >= 500 AND dependency IS NOT NULL
        GROUP BY dependency ORDER BY count(*) DESC, dependency LIMIT 1
    ) AS blame
    FROM incident_minutes m
), walks AS (
    SELECT service, minute_bucket, [service] AS path, blame FROM blames
    UNION ALL
    SELECT w.service, w.minute_bucket, list_append(w.path, w.blame), b.blame
    FROM walks w LEFT JOIN blames b ON b.service = w.blame AND b.minute_bucket = w.minute_bucket
    WHERE NOT list_contains(w.path, w.blame)
)
SELECT service, minute_bucket, path[-1] AS root_cause, (len(path) - 1)::INT AS hops, path AS blame_path,
       blame IS NOT NULL AS is_cycle
FROM walks
WHERE blame IS NULL OR list_contains(path, blame)
