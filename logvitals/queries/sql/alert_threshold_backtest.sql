-- uses: judged_minutes
WITH candidates AS (
    SELECT *, unnest([1, 5, 10]) AS min_requests FROM (SELECT unnest([1, 2, 5, 10, 20, 30, 50]) AS threshold_pct)
), outcomes AS (
    SELECT threshold_pct, min_requests, verdict <> 'healthy' AS faulty,
           request_count >= min_requests AND 100 * error_count >= threshold_pct * request_count AS flagged
    FROM candidates LEFT JOIN judged_minutes ON true
)
SELECT threshold_pct, min_requests, count(*) FILTER (flagged AND faulty) AS true_positives,
       count(*) FILTER (flagged AND NOT faulty) AS false_positives,
       count(*) FILTER (NOT flagged AND faulty) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT faulty) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_score
FROM outcomes
GROUP BY 1, 2
