-- uses: incident_events
SELECT service, start_minute, min(event_ts) FILTER (status_code >= 500) AS first_error_at,
       min(landed_at) FILTER (5 * errors >= requests) AS visible_at,
       floor((epoch_us(visible_at) - epoch_us(first_error_at)) / 1000)::BIGINT AS delay_ms,
       delay_ms <= 60000 AS within_target
FROM (
    SELECT *, count(*) OVER so_far AS requests, count(*) FILTER (status_code >= 500) OVER so_far AS errors
    FROM incident_events
    WINDOW so_far AS (PARTITION BY service, date_trunc('minute', event_ts) ORDER BY landed_at)
)
GROUP BY 1, 2
