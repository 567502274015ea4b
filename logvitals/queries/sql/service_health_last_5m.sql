-- uses: snapshot_health
SELECT *, (row_number() OVER (ORDER BY error_rate DESC, service))::INT AS service_rank
FROM (
    SELECT service, sum(request_count)::BIGINT AS requests, sum(error_count)::BIGINT AS errors,
           errors / requests AS error_rate, max(p95_latency_ms) AS p95_latency_ms
    FROM snapshot_health
    WHERE minute_bucket >= TIMESTAMPTZ '2026-03-03 00:12:30+00' - INTERVAL 5 MINUTE
    GROUP BY service
)
