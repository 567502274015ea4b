-- uses: silver_service_events
WITH RECURSIVE edges AS (
    SELECT service, dependency, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY service) AS share
    FROM silver_service_events
    WHERE status_code >= 500 AND dependency <> service
    GROUP BY 1, 2
), nodes AS (
    SELECT name, count(*) OVER () AS n FROM (SELECT service AS name FROM edges UNION SELECT dependency FROM edges)
), routes AS (
    SELECT service AS source, dependency AS target, share FROM edges
    UNION ALL
    SELECT name, unnest((SELECT list(name) FROM nodes)), 1 / n FROM nodes WHERE name NOT IN (SELECT service FROM edges)
), scores AS (
    SELECT 0 AS step, name, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, target, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores JOIN (FROM routes UNION ALL SELECT name, name, 0 FROM nodes) ON source = name
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT name AS node_name, (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges WHERE dependency = name) AS blamed_errors,
       score AS blame_score
FROM scores
WHERE step = 20
