-- uses: on_time_copies
SELECT * EXCLUDE (raw_payload), max(event_ts) OVER () - INTERVAL 5 MINUTE AS final_through
FROM on_time_copies
QUALIFY row_number() OVER (PARTITION BY event_id, event_ts ORDER BY landed_at DESC, raw_payload DESC) = 1
