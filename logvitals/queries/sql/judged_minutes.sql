-- uses: gold_service_health
SELECT g.*, verdict
FROM gold_service_health g JOIN minute_reviews USING (service, minute_bucket)
WHERE verdict IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY service, minute_bucket ORDER BY reviewed_at DESC, review_id DESC) = 1
