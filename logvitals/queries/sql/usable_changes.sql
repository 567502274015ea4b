SELECT DISTINCT *
FROM event_changes
WHERE op = 'd' OR (op IN ('c', 'u', 'r') AND new_row.event_ts IS NOT NULL AND new_row.service IS NOT NULL)
