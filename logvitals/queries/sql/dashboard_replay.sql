-- uses: request_copies
WITH shown AS (
    SELECT DISTINCT *, date_trunc('minute', event_ts) + to_minutes(unnest([1, 2, 3, 4, 5])) AS tick FROM request_copies
), panels AS (
    SELECT tick, service, count(*) AS requests, count(*) FILTER (status_code >= 500) AS errors,
           errors / requests AS error_rate
    FROM shown s
    WHERE landed_at <= tick AND NOT EXISTS (
        SELECT 1 FROM request_copies c
        WHERE c.event_id = s.event_id AND c.landed_at <= s.tick
          AND (c.landed_at, c.raw_payload) > (s.landed_at, s.raw_payload)
    )
    GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY tick ORDER BY error_rate DESC, service))::INT AS service_rank FROM panels
