-- uses: silver_service_events
WITH RECURSIVE edges AS (
    SELECT DISTINCT dependency, service FROM silver_service_events WHERE dependency IS NOT NULL
), reach AS (
    SELECT dependency, service, 1 AS hops FROM edges
    UNION
    SELECT r.dependency, e.service, hops + 1
    FROM reach r JOIN edges e ON e.dependency = r.service
    WHERE hops < (SELECT count(DISTINCT service) FROM edges)
)
SELECT dependency, service, min(hops) AS hops, count(*) OVER (PARTITION BY dependency) AS affected_count
FROM reach
WHERE dependency <> service
GROUP BY 1, 2
