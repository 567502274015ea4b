-- uses: service_health_last_5m
SELECT * EXCLUDE (service_rank),
       service || ' is doing worst: ' || (error_rate * 100)::DECIMAL(18, 9)::DECIMAL(9, 1) || '% of its requests fail'
           || coalesce(' and its P95 latency is ' || p95_latency_ms::DECIMAL(18, 2)::BIGINT || ' ms', '')
           || '.' AS callout
FROM service_health_last_5m
WHERE service_rank = 1
