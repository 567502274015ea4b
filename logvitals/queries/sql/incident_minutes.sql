-- uses: gold_service_health
SELECT * EXCLUDE (island), min(minute_bucket) OVER (PARTITION BY service, island) AS start_minute
FROM (
    SELECT *, minute_bucket - to_minutes(row_number() OVER (PARTITION BY service ORDER BY minute_bucket)) AS island
    FROM gold_service_health
    WHERE 5 * error_count >= request_count
)
