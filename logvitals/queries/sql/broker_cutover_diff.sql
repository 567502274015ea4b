-- uses: silver_service_events
WITH brokered AS (
    SELECT p.* EXCLUDE (raw_payload, reason)
    FROM decoded_records JOIN typed_payloads p USING (raw_payload)
    WHERE reason IS NULL AND log_level <> 'HEARTBEAT'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at DESC, raw_payload DESC) = 1
), agreed AS (
    SELECT event_id FROM (FROM brokered INTERSECT SELECT * EXCLUDE (landed_at) FROM silver_service_events)
)
SELECT coalesce(b.service, d.service) AS service, count(a.event_id) AS same_count,
       count(*) FILTER (b.event_id = d.event_id AND a.event_id IS NULL) AS different_count,
       count(*) FILTER (d.event_id IS NULL) AS broker_only_count,
       count(*) FILTER (b.event_id IS NULL) AS direct_only_count
FROM brokered b
FULL JOIN silver_service_events d ON b.event_id = d.event_id
LEFT JOIN agreed a ON a.event_id = b.event_id
GROUP BY 1
HAVING count(b.event_id) > 0
