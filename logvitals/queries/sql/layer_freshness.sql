-- uses: snapshot_health
SELECT *, date_diff('second', date_trunc('second', latest_at), TIMESTAMPTZ '2026-03-03 00:12:30+00') AS seconds_behind
FROM (
    SELECT 'Bronze' AS layer, 1 AS layer_order, max(landed_at) AS latest_at
    FROM log_deliveries
    WHERE landed_at <= TIMESTAMPTZ '2026-03-03 00:12:30+00'
    UNION ALL SELECT 'Silver', 2, max(landed_at) FROM snapshot_events
    UNION ALL SELECT 'Gold', 3, max(minute_bucket) FROM snapshot_health
    UNION ALL SELECT 'Serving', 4, max(minute_bucket) FROM snapshot_health
)
