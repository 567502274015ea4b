-- uses: request_copies
SELECT *, date_trunc('minute', event_ts) AS minute_bucket
FROM request_copies
WHERE landed_at <= TIMESTAMPTZ '2026-03-03 00:12:30+00'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, raw_payload DESC) = 1
