-- uses: delivery_offsets
WITH counters AS (
    SELECT channel_id, max(sent) AS sent, max(append_errors) AS append_errors,
           max(rows_error_count) AS rows_error_count,
           (epoch_us(max(reported_at)) - epoch_us(min(reported_at))) // 1000000 AS elapsed_seconds
    FROM channel_reports
    GROUP BY channel_id
)
SELECT channel_id, sent, append_errors, rows_error_count, elapsed_seconds, count(landed_at) AS landed_rows,
       if(sent IS NULL, NULL, count(DISTINCT place) FILTER (place <= sent)) AS landed_offsets,
       sent - append_errors - coalesce(rows_error_count, 0) - landed_offsets AS unaccounted
FROM counters FULL JOIN delivery_offsets USING (channel_id)
GROUP BY 1, 2, 3, 4, 5
