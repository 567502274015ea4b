-- uses: on_time_events
SELECT * EXCLUDE (final_through) FROM on_time_events WHERE event_ts <= final_through
