-- uses: service_health_last_5m
SELECT *, error_rank = 1 AND count(*) OVER (PARTITION BY error_rank) = 1
      AND latency_rank = 1 AND count(*) OVER (PARTITION BY latency_rank) = 1 AS is_worst_on_both
FROM (
    SELECT service, error_rate, p95_latency_ms, (rank() OVER (ORDER BY error_rate DESC))::INT AS error_rank,
           (rank() OVER (ORDER BY round(p95_latency_ms, 2) DESC NULLS LAST))::INT AS latency_rank
    FROM service_health_last_5m
)
