SELECT count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at FROM log_deliveries
