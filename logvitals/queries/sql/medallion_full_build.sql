-- uses: quarantine_events, gold_service_health
SELECT 'Bronze' AS layer, 1 AS layer_order, count(*) AS row_count, count(*) AS event_count, max(landed_at) AS latest_at
FROM log_deliveries
UNION ALL
SELECT 'Quarantine', 2, count(*), count(*), max(landed_at) FROM quarantine_events
UNION ALL
SELECT 'Silver', 3, count(*), count(*), max(landed_at) FROM silver_service_events
UNION ALL
SELECT 'Gold', 4, count(*), coalesce(sum(request_count), 0)::BIGINT, max(minute_bucket) FROM gold_service_health
UNION ALL
SELECT 'Serving', 5, count(*), coalesce(sum(request_count), 0)::BIGINT, max(minute_bucket) FROM gold_service_health
