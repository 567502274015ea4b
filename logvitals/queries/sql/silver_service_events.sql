-- uses: request_copies
SELECT * EXCLUDE (raw_payload)
FROM request_copies
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, raw_payload DESC) = 1
