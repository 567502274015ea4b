-- uses: on_time_copies
SELECT DISTINCT a.trace_id, a.event_id AS caller_event_id, a.service AS caller_service,
       b.event_id AS callee_event_id, b.service AS callee_service
FROM on_time_copies a JOIN on_time_copies b ON a.trace_id = b.trace_id AND a.dependency = b.service
WHERE a.status_code >= 500 AND b.status_code >= 500 AND a.event_id <> b.event_id
  AND a.trace_id <> '00000000-0000-0000-0000-000000000000'
  AND abs(epoch_us(a.event_ts) - epoch_us(b.event_ts)) <= 60000000
