-- uses: gold_stream_bounded
WITH minutes AS (
    SELECT *, 5 * error_count >= request_count AS degraded FROM gold_stream_bounded
), turns AS (
    SELECT b.*
    FROM minutes a
    JOIN minutes b
      ON a.service = b.service AND a.minute_bucket + INTERVAL 1 MINUTE = b.minute_bucket AND a.degraded = b.degraded
    QUALIFY b.degraded <> lag(b.degraded, 1, false) OVER (PARTITION BY b.service ORDER BY b.minute_bucket)
)
SELECT service, minute_bucket, if(degraded, 'opened', 'closed') AS notification,
       if(degraded, minute_bucket, lag(minute_bucket) OVER (PARTITION BY service ORDER BY minute_bucket))
           AS opened_minute,
       error_rate
FROM turns
