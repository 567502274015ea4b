-- uses: json_objects
WITH converted AS (
    SELECT
        raw_payload, doc,
        CASE
            WHEN regexp_full_match(doc ->> 'event_ts', wall_clock || '(Z|[+-]\d\d:[0-5]\d)')
                THEN TRY_CAST(doc ->> 'event_ts' AS TIMESTAMPTZ)
            WHEN regexp_full_match(doc ->> 'event_ts', wall_clock)
                THEN TRY_CAST((doc ->> 'event_ts') || 'Z' AS TIMESTAMPTZ)
        END AS event_ts,
        [
            CASE
                WHEN json_type(doc -> field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR regexp_full_match(doc ->> field, '-?\d+(\.\d+)?')
                THEN TRY_CAST(round(TRY_CAST(doc ->> field AS DECIMAL(38, 25))) AS INTEGER)
            END
            FOR field IN ['status_code', 'latency_ms']
        ] AS numbers
    FROM (SELECT *, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS wall_clock FROM json_objects)
)
SELECT
    raw_payload, doc ->> 'event_id' AS event_id, event_ts, doc ->> 'service' AS service, doc ->> 'level' AS log_level,
    numbers[1] AS status_code, numbers[2]::BIGINT AS latency_ms, doc ->> 'endpoint' AS endpoint,
    doc ->> 'region' AS region, doc ->> 'trace_id' AS trace_id, doc ->> 'dependency' AS dependency,
    doc ->> 'message' AS message,
    CASE
        WHEN (doc ->> 'event_id') IS NULL THEN 'missing_event_id'
        WHEN (doc ->> 'event_ts') IS NULL THEN 'missing_event_ts'
        WHEN (doc ->> 'service') IS NULL THEN 'missing_service'
        WHEN event_ts IS NULL THEN 'bad_event_ts'
        WHEN (doc ->> 'status_code') IS NOT NULL AND numbers[1] IS NULL THEN 'bad_status_code'
        WHEN (doc ->> 'latency_ms') IS NOT NULL AND numbers[2] IS NULL THEN 'bad_latency_ms'
    END AS reason
FROM converted
