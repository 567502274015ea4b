-- uses: gold_service_health
SELECT * FROM gold_service_health WHERE error_rate > 0
