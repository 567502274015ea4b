-- uses: gold_service_health
WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY service ORDER BY minute_bucket) AS step FROM gold_service_health
), walk AS (
    SELECT service, step, minute_bucket, minute_bucket AS onset, error_count AS errors,
           greatest(0, 20 * error_count - request_count) AS score
    FROM minutes
    WHERE step = 1
    UNION ALL
    SELECT m.service, m.step, m.minute_bucket, if(score BETWEEN 1 AND 99, onset, m.minute_bucket),
           if(score BETWEEN 1 AND 99, errors, 0) + error_count,
           greatest(0, if(score < 100, score, 0) + 20 * error_count - request_count)
    FROM walk w JOIN minutes m ON m.service = w.service AND m.step = w.step + 1
)
SELECT service, minute_bucket AS alarm_minute, onset AS onset_minute, score AS alarm_score, errors AS error_count
FROM walk
WHERE score >= 100
