-- uses: typed_deliveries
SELECT event_id, count(*) AS copies, count(DISTINCT channel_id) AS channel_count,
       count(DISTINCT (
           event_ts, service, log_level, status_code, latency_ms, endpoint, region, trace_id, dependency, message
       )) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT (service, date_trunc('minute', event_ts))) > 1 AS moves_bucket
FROM typed_deliveries
WHERE reason IS NULL
GROUP BY event_id
HAVING copies > 1
