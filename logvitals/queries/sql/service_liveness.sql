-- uses: typed_deliveries
SELECT service, max(landed_at) AS last_landed_at, max(landed_at) FILTER (log_level = 'HEARTBEAT') AS last_heartbeat_at,
       count(DISTINCT event_id) FILTER (log_level = 'HEARTBEAT') AS heartbeat_count, max(gap) // 1000 AS longest_gap_ms,
       last_landed_at < TIMESTAMPTZ '2026-03-03 00:12:30+00' - INTERVAL 5 MINUTE AS is_silent
FROM (
    SELECT *, nullif(epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER (PARTITION BY service ORDER BY landed_at), 0)
                  AS gap
    FROM typed_deliveries
    WHERE reason IS NULL AND landed_at <= TIMESTAMPTZ '2026-03-03 00:12:30+00'
)
GROUP BY service
