-- uses: on_time_copies
WITH errors AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY service ORDER BY event_ts) + INTERVAL 60 SECOND AS after_gap
    FROM (SELECT DISTINCT event_id, event_ts, service FROM on_time_copies WHERE status_code >= 500)
)
SELECT service, min(event_ts) AS first_error_at, max(event_ts) AS last_error_at, count(*) AS error_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY service ORDER BY event_ts) AS burst FROM errors)
GROUP BY service, burst
HAVING count(*) >= 3 AND max(event_ts) <= (SELECT max(event_ts) FROM errors) - INTERVAL 5 MINUTE
