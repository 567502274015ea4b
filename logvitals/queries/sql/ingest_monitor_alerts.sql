-- uses: typed_deliveries
WITH counts AS MATERIALIZED (
    SELECT service_tag, time_bucket(INTERVAL 5 MINUTE, landed_at) AS start, count(*) AS total,
           count(reason) AS malformed,
           count(*) FILTER (reason IS NULL AND epoch_us(landed_at) - epoch_us(event_ts) > 60000000) AS lagging
    FROM typed_deliveries
    GROUP BY 1, 2
), expected AS (
    SELECT service_tag, unnest(generate_series(min(start), (SELECT max(start) FROM counts), INTERVAL 5 MINUTE)) AS start
    FROM counts
    WHERE service_tag IS NOT NULL
    GROUP BY 1
), breaches AS (
    SELECT 'malformed' AS monitor, service_tag, start, malformed AS affected
    FROM counts WHERE malformed >= 5 AND 10 * malformed >= total
    UNION ALL SELECT 'lag', service_tag, start, lagging FROM counts WHERE lagging >= 5 AND 10 * lagging >= total
    UNION ALL SELECT 'silent', service_tag, start, 0 FROM expected ANTI JOIN counts USING (service_tag, start)
)
SELECT monitor, service_tag, min(start) AS first_interval, max(start) AS last_interval,
       sum(affected)::BIGINT AS affected_rows, max(start) = (SELECT max(start) FROM counts) AS is_open
FROM (
    SELECT *, epoch(start) - 300 * row_number() OVER (PARTITION BY monitor, service_tag ORDER BY start) AS run
    FROM breaches
)
GROUP BY monitor, service_tag, run
