-- uses: gold_service_health
SELECT *, 100 * error_count / request_count AS burn_rate,
       100 * sum(error_count) OVER so_far / sum(request_count) OVER whole_day AS budget_used,
       100 * sum(error_count) OVER so_far > sum(request_count) OVER whole_day AS is_exhausted
FROM (
    SELECT service, date_trunc('hour', minute_bucket) AS hour_bucket, sum(request_count)::BIGINT AS request_count,
           sum(error_count)::BIGINT AS error_count
    FROM gold_service_health
    GROUP BY 1, 2
)
WINDOW whole_day AS (PARTITION BY service, date_trunc('day', hour_bucket)), so_far AS (whole_day ORDER BY hour_bucket)
