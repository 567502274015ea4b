-- uses: snapshot_health
WITH grid AS (
    SELECT service, step, TIMESTAMPTZ '2026-03-03 00:12:00+00' - to_minutes(60 - step) AS minute_bucket
    FROM (SELECT service, unnest(range(1, 61)) AS step FROM (SELECT DISTINCT service FROM snapshot_health))
)
SELECT service, minute_bucket, coalesce(h.request_count, 0) AS request_count, coalesce(h.error_count, 0) AS error_count,
       coalesce(h.error_rate, 0) AS error_rate, p95_latency_ms,
       (step - max(if(h.request_count > 0, step, 0)) OVER (PARTITION BY service ORDER BY step))::INT AS silent_minutes
FROM grid LEFT JOIN snapshot_health h USING (service, minute_bucket)
