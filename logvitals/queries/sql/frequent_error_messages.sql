-- uses: silver_service_events
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS estimated_count,
       (sum(count(*)) OVER ())::BIGINT AS total_errors
FROM silver_service_events
WHERE status_code >= 500 AND message IS NOT NULL
GROUP BY 1
QUALIFY 100 * estimated_count >= total_errors
