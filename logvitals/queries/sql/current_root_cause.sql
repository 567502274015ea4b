-- uses: snapshot_events
WITH recent AS (
    SELECT *, count(*) OVER (PARTITION BY service) AS requests,
           count(*) FILTER (status_code >= 500) OVER (PARTITION BY service) AS errors
    FROM snapshot_events
    WHERE minute_bucket >= TIMESTAMPTZ '2026-03-03 00:12:30+00' - INTERVAL 5 MINUTE
)
SELECT service,
       (row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, dependency NULLS LAST))::INT AS cause_rank,
       dependency, count(*) AS error_count, count(*) / max(errors) AS error_share, max(event_ts) AS last_seen,
       first(message ORDER BY event_ts DESC, event_id DESC) AS latest_message
FROM recent
WHERE status_code >= 500 AND 5 * errors >= requests
GROUP BY service, dependency
QUALIFY cause_rank <= 3
