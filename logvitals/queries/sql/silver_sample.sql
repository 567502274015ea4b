-- uses: silver_service_events
SELECT * FROM silver_service_events ORDER BY event_id LIMIT 10
