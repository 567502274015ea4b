-- uses: incident_suspects
WITH worded AS (
    SELECT service, start_minute, end_minute, suspect,
           list_distinct([lower(word) FOR word IN flatten(list(regexp_extract_all(message, '[A-Za-z]+')))]) AS words
    FROM incident_suspects JOIN incident_events USING (service, start_minute)
    WHERE status_code >= 500 AND message IS NOT NULL
    GROUP BY 1, 2, 3, 4
), pairs AS (
    SELECT a.service, a.start_minute, b.service AS similar_service, b.start_minute AS similar_start_minute,
           len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
    FROM worded a JOIN worded b ON b.end_minute < a.start_minute AND (a.service = b.service OR a.suspect = b.suspect)
    WHERE list_has_any(a.words, b.words)
)
SELECT service, start_minute,
       (row_number() OVER (
           PARTITION BY service, start_minute ORDER BY similarity DESC, similar_start_minute DESC, similar_service
       ))::INT AS match_rank,
       similar_service, similar_start_minute, similarity
FROM pairs
QUALIFY match_rank <= 3
