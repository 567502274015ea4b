-- uses: payload_fields
WITH screened AS (
    SELECT *, CASE
        WHEN record_value IS NULL THEN 'no_value'
        WHEN NOT EXISTS (FROM json_objects o WHERE o.raw_payload = d.raw_payload) THEN 'bad_json'
        WHEN NOT EXISTS (FROM payload_rules r WHERE r.schema_id = d.schema_id) THEN 'unknown_schema'
    END AS refusal
    FROM decoded_records d
)
SELECT topic, partition_id, record_offset, NULL AS field_name, refusal AS violation
FROM screened
WHERE refusal IS NOT NULL
UNION ALL
SELECT topic, partition_id, record_offset, r.field_name, CASE
    WHEN coalesce(f.json_type, 'null') = 'null' THEN if(is_required, 'missing', NULL)
    WHEN f.json_type <> r.json_type THEN 'wrong_type'
    WHEN f.json_type = 'string' AND NOT list_contains(allowed_values, content) THEN 'not_allowed'
    WHEN f.json_type = 'number'
     AND (TRY_CAST(content AS DOUBLE) < min_value OR TRY_CAST(content AS DOUBLE) > max_value) THEN 'out_of_range'
END AS violation
FROM screened s
JOIN payload_rules r USING (schema_id)
LEFT JOIN payload_fields f ON f.raw_payload = s.raw_payload AND f.field_name = r.field_name
WHERE refusal IS NULL AND violation IS NOT NULL
