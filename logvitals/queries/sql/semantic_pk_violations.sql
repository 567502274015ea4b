-- uses: gold_service_health
SELECT service, minute_bucket, count(*) AS row_count,
       if(service IS NULL OR minute_bucket IS NULL, 'null_key', 'repeated_key') AS problem
FROM gold_service_health
GROUP BY service, minute_bucket
HAVING count(*) > 1 OR service IS NULL OR minute_bucket IS NULL
