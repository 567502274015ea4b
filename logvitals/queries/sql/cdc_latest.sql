-- uses: usable_changes
SELECT event_id, new_row.*, change_seq, changed_at
FROM usable_changes
QUALIFY change_seq = max(change_seq) OVER (PARTITION BY event_id) AND op <> 'd'
