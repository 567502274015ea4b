-- uses: json_objects
SELECT raw_payload, field.key AS field_name, field.value ->> '$' AS content,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
       END AS json_type
FROM json_objects, json_each(doc) AS field
