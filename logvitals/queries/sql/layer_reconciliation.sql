-- uses: typed_deliveries
WITH sorted AS (
    SELECT *, CASE
        WHEN reason IS NOT NULL THEN 'quarantined' WHEN log_level IS NULL THEN 'no_level'
        WHEN log_level = 'HEARTBEAT' THEN 'heartbeat' ELSE 'request'
    END AS kind
    FROM typed_deliveries
)
SELECT date_trunc('hour', landed_at) AS landing_hour, service, count(*) AS deliveries,
       count(*) FILTER (kind = 'quarantined') AS quarantined, count(*) FILTER (kind = 'no_level') AS no_level,
       count(*) FILTER (kind = 'heartbeat') AS heartbeats,
       count(*) FILTER (kind = 'request' AND place > 1) AS superseded,
       count(*) FILTER (kind = 'request' AND place = 1) AS kept
FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, event_id ORDER BY landed_at DESC, raw_payload DESC) AS place
    FROM sorted
)
GROUP BY 1, 2
