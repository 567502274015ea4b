-- uses: usable_changes
SELECT event_id, (row_number() OVER in_order)::INT AS version_number, change_seq, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to, op = 'd' AS is_deleted,
       lead(change_seq) OVER in_order IS NULL AS is_current,
       kept.service, kept.status_code, kept.latency_ms, kept.message
FROM (SELECT *, if(op = 'd', NULL, new_row) AS kept FROM usable_changes)
WINDOW in_order AS (PARTITION BY event_id ORDER BY change_seq)
