SELECT DISTINCT *, try(decode(record_value)) AS raw_payload FROM broker_records
