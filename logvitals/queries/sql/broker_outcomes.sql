-- uses: decoded_records
SELECT topic, partition_id, record_offset,
       CASE WHEN record_value IS NULL THEN 'no_value' WHEN raw_payload IS NULL THEN 'bad_encoding' ELSE 'landed' END
           AS outcome,
       raw_payload, appended_at
FROM decoded_records
