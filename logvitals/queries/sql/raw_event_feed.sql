-- uses: typed_deliveries
SELECT (row_number() OVER (ORDER BY landed_at DESC, raw_payload DESC NULLS LAST))::INT AS feed_rank,
       service, log_level AS level, status_code, endpoint,
       date_diff('second', date_trunc('second', landed_at), TIMESTAMPTZ '2026-03-03 00:12:30+00') AS seconds_ago
FROM typed_deliveries
WHERE landed_at <= TIMESTAMPTZ '2026-03-03 00:12:30+00'
QUALIFY feed_rank <= 15
