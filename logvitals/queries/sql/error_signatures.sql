-- uses: silver_service_events
SELECT service,
       trim(regexp_replace(regexp_replace(headline, '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS signature,
       count(*) AS error_count, count(DISTINCT message) AS message_count, min(event_ts) AS first_seen,
       max(event_ts) AS last_seen, first(event_id ORDER BY event_ts, event_id) AS example_event_id
FROM (
    SELECT *, translate(
        split_part(coalesce(message, ''), chr(10), 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS headline
    FROM silver_service_events
    WHERE status_code >= 500
)
GROUP BY 1, 2
