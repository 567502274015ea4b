-- uses: incident_suspects
WITH RECURSIVE links AS (
    SELECT a.service, a.start_minute, b.service AS other_service, b.start_minute AS other_start
    FROM incident_suspects a
    JOIN incident_suspects b ON a.start_minute <= b.end_minute AND b.start_minute <= a.end_minute
    WHERE a.suspect = b.service OR b.suspect = a.service OR a.suspect = b.suspect
), reached AS (
    SELECT service, start_minute, service AS other_service, start_minute AS other_start FROM incident_suspects
    UNION
    SELECT r.service, r.start_minute, l.other_service, l.other_start
    FROM reached r JOIN links l ON l.service = r.other_service AND l.start_minute = r.other_start
)
SELECT service, start_minute, first(other_service ORDER BY other_start, other_service) AS lead_service,
       min(other_start) AS lead_start_minute, count(*) AS cluster_size
FROM reached
GROUP BY 1, 2
