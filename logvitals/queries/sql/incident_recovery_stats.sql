-- uses: incident_windows
SELECT service, active_minutes, count(start_minute) AS incident_count,
       coalesce(sum(minute_count), 0)::BIGINT AS degraded_minutes, max(minute_count) AS longest_minutes,
       avg(minute_count) AS mean_recovery_minutes, avg(minutes_well) AS mean_minutes_between,
       (active_minutes - degraded_minutes) / active_minutes AS healthy_share
FROM (SELECT service, count(*) AS active_minutes FROM gold_service_health GROUP BY service)
LEFT JOIN (
    SELECT *, date_diff('minute', lag(end_minute) OVER (PARTITION BY service ORDER BY start_minute), start_minute) - 1
                  AS minutes_well
    FROM incident_windows
) USING (service)
GROUP BY 1, 2
