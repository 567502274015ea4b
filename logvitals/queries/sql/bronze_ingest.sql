SELECT channel_id, offset_token, service_tag, raw_payload, landed_at FROM log_deliveries
