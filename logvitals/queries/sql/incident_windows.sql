-- uses: incident_minutes
SELECT service, start_minute, max(minute_bucket) AS end_minute, count(*)::INT AS minute_count,
       sum(request_count)::BIGINT AS request_count, sum(error_count)::BIGINT AS error_count,
       max(error_rate) AS peak_error_rate
FROM incident_minutes
GROUP BY 1, 2
