-- uses: semantic_term_resolution
SELECT r.*, names, asked_at - to_minutes(coalesce(window_minutes, 5)::BIGINT) AS since
FROM metric_requests r
JOIN (
    SELECT request_id, list(resolved_name) AS names
    FROM semantic_term_resolution
    GROUP BY request_id
    HAVING bool_and(status = 'ok') AND bool_or(asked_as = 'metric')
) USING (request_id)
