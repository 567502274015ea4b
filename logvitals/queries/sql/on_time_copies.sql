-- uses: request_copies
SELECT * FROM request_copies
WHERE landed_at BETWEEN event_ts - INTERVAL 60 SECOND AND event_ts + INTERVAL 120 SECOND
