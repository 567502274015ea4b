-- uses: incident_events
SELECT i.*, (
    SELECT dependency FROM incident_events e
    WHERE e.service = i.service AND e.start_minute = i.start_minute AND status_code >= 500 AND dependency IS NOT NULL
    GROUP BY dependency ORDER BY count(*) DESC, dependency LIMIT 1
) AS suspect
FROM incident_windows i
