-- uses: typed_deliveries
SELECT date_trunc('minute', landed_at) AS landing_minute, count(*) AS deliveries,
       quantile_cont(lag_ms, 0.5) AS p50_lag_ms, quantile_cont(lag_ms, 0.95) AS p95_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (lag_ms > 60000) AS late_count, count(*) FILTER (lag_ms < 0) AS early_count
FROM (
    SELECT landed_at, floor((epoch_us(landed_at) - epoch_us(event_ts)) / 1000)::BIGINT AS lag_ms
    FROM typed_deliveries
    WHERE reason IS NULL
)
GROUP BY 1
