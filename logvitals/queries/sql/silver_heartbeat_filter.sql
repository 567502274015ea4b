-- uses: request_copies
SELECT * EXCLUDE (raw_payload) FROM request_copies
