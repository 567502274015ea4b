-- uses: incident_suspects
SELECT service, start_minute, end_minute, request_count, error_count, error_count / request_count AS error_rate,
       (SELECT max(p95_latency_ms) FROM incident_minutes m
        WHERE m.service = i.service AND m.start_minute = i.start_minute) AS worst_p95_latency_ms,
       suspect AS suspected_dependency,
       (SELECT message FROM incident_events e
        WHERE e.service = i.service AND e.start_minute = i.start_minute AND status_code >= 500
          AND message IS NOT NULL AND dependency IS NOT DISTINCT FROM suspect
        GROUP BY message ORDER BY count(*) DESC, message LIMIT 1) AS top_message,
       format(
           '{} was degraded for {} min from {} UTC, failing {} of {} requests ({}%){}.',
           service, minute_count, strftime(start_minute, '%Y-%m-%d %H:%M'), error_count, request_count,
           (error_rate * 100)::DECIMAL(18, 9)::DECIMAL(9, 1)::VARCHAR,
           coalesce('; the suspected dependency is ' || suspect, '')
       ) AS summary
FROM incident_suspects i
