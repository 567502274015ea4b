-- uses: silver_service_events
SELECT *, sum(request_count) OVER (PARTITION BY service ORDER BY bucket_floor_ms)
        / sum(request_count) OVER (PARTITION BY service) AS cumulative_share
FROM (
    SELECT service, coalesce(list_max([1::BIGINT << n FOR n IN range(32) IF 1::BIGINT << n <= latency_ms]), 0)
               AS bucket_floor_ms,
           count(*) AS request_count, count(*) FILTER (status_code >= 500) AS error_count
    FROM silver_service_events
    WHERE latency_ms >= 0
    GROUP BY 1, 2
)
