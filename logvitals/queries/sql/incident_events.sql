-- uses: incident_windows
SELECT e.*, start_minute
FROM silver_service_events e
JOIN incident_windows i
  ON e.service = i.service AND event_ts >= start_minute AND event_ts < end_minute + INTERVAL 1 MINUTE
