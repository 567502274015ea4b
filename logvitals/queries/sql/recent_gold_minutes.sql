-- uses: gold_service_health
SELECT *, (row_number() OVER (ORDER BY minute_bucket DESC, service))::INT AS row_rank
FROM gold_service_health
QUALIFY row_rank <= 10
