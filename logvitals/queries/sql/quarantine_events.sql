-- uses: typed_deliveries
SELECT channel_id, offset_token, service_tag, raw_payload, landed_at, reason
FROM typed_deliveries
WHERE reason IS NOT NULL
