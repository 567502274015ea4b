-- uses: cdc_latest, silver_service_events
SELECT * EXCLUDE (changed_at) FROM cdc_latest WHERE log_level <> 'HEARTBEAT'
UNION ALL
SELECT * EXCLUDE (landed_at), NULL FROM silver_service_events ANTI JOIN usable_changes USING (event_id)
