-- uses: decoded_records
-- The distinct payloads that are one standard JSON object. DuckDB also lets NaN, Infinity and trailing commas pass.
SELECT raw_payload, doc
FROM (
    SELECT raw_payload, CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS doc
    FROM (SELECT raw_payload FROM log_deliveries UNION SELECT raw_payload FROM decoded_records)
)
WHERE json_type(doc) = 'OBJECT'
  AND len(json_keys(doc)) = len(list_distinct(json_keys(doc)))
  AND NOT regexp_matches(regexp_replace(raw_payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
