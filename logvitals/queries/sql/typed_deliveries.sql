-- uses: typed_payloads
SELECT d.*, p.* EXCLUDE (raw_payload, reason), if(p.raw_payload IS NULL, 'bad_json', p.reason) AS reason
FROM log_deliveries d LEFT JOIN typed_payloads p ON d.raw_payload = p.raw_payload
