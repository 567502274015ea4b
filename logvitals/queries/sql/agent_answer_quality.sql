-- uses: answers_as_asked, semantic_request_answers
WITH figures AS (
    SELECT request_id, metric_name, list(metric_value) FILTER (side = 'said') AS said,
           list(metric_value) FILTER (side = 'due') AS due, list(metric_value) FILTER (side = 'settled') AS settled
    FROM (
        SELECT *, 'said' AS side FROM assistant_figures
        UNION ALL BY NAME SELECT *, 'due' AS side FROM answers_as_asked
        UNION ALL BY NAME SELECT *, 'settled' AS side FROM semantic_request_answers
    )
    GROUP BY request_id, service, minute_bucket, metric_name
), graded AS (
    SELECT request_id, metric_name,
           CASE WHEN said IS NULL THEN 'missing' WHEN due IS NULL THEN 'unfounded'
                WHEN list_bool_and([coalesce(abs(x - due[1]) <= 1e-6, x IS NOT DISTINCT FROM due[1]) FOR x IN said])
                    THEN 'agreeing'
                ELSE 'differing'
           END AS grade,
           due IS NOT NULL
               AND NOT coalesce(abs(settled[1] - due[1]) <= 1e-6, settled IS NOT DISTINCT FROM due) AS drifted
    FROM figures
    WHERE said IS NOT NULL OR due IS NOT NULL
)
SELECT date_trunc('hour', asked_at) AS asked_hour, metric_name, count(DISTINCT request_id) AS request_count,
       count(*) AS figure_count, count(*) FILTER (grade = 'agreeing') AS agreeing_count,
       count(*) FILTER (grade = 'differing') AS differing_count, count(*) FILTER (grade = 'missing') AS missing_count,
       count(*) FILTER (grade = 'unfounded') AS unfounded_count, count(*) FILTER (drifted) AS drifted_count,
       agreeing_count / figure_count AS agreement_rate
FROM graded LEFT JOIN metric_requests USING (request_id)
GROUP BY 1, 2
