WITH vocabulary AS (
    SELECT kind, name, unnest(list_append(synonyms, name)) AS word
    FROM (VALUES
        ('dimension', 'service', ['service name', 'microservice', 'component']),
        ('dimension', 'minute_bucket', ['time', 'minute', 'timestamp']),
        ('fact', 'request_count', []),
        ('fact', 'error_count', []),
        ('fact', 'error_rate', ['error percentage', 'failure rate']),
        ('fact', 'p95_latency_ms', ['latency', 'response time', 'p95']),
        ('metric', 'total_requests', ['traffic', 'volume']),
        ('metric', 'total_errors', []),
        ('metric', 'avg_error_rate', ['average error rate']),
        ('metric', 'worst_p95_latency', ['worst latency', 'peak latency'])
    ) AS terms (kind, name, synonyms)
), asked AS (
    SELECT request_id, asked_as, generate_subscripts(terms, 1)::INT AS term_index, unnest(terms) AS term
    FROM (
        SELECT request_id, 'metric' AS asked_as, metric_terms AS terms FROM metric_requests
        UNION ALL SELECT request_id, 'dimension', dimension_terms FROM metric_requests
    )
)
SELECT asked.*, name AS resolved_name,
       CASE WHEN name IS NULL THEN 'unknown' WHEN kind = asked_as THEN 'ok' ELSE 'wrong_kind' END AS status
FROM asked
LEFT JOIN vocabulary ON word = translate(trim(term, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
