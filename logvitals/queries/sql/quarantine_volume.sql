-- uses: typed_deliveries
SELECT service_tag, interval_start, count(*) AS deliveries, count(reason) AS invalid_count,
       invalid_count / deliveries AS invalid_share,
       first(reason ORDER BY alike DESC, reason) FILTER (reason IS NOT NULL) AS top_reason,
       invalid_count >= 5 AND 10 * invalid_count >= deliveries AS is_spike
FROM (
    SELECT service_tag, reason, time_bucket(INTERVAL 5 MINUTE, landed_at) AS interval_start,
           count(*) OVER (PARTITION BY service_tag, interval_start, reason) AS alike
    FROM typed_deliveries
)
GROUP BY 1, 2
HAVING invalid_count > 0
