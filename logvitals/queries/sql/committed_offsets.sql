-- uses: delivery_offsets
SELECT channel_id, coalesce(max(place), 0) AS highest_offset,
       coalesce(max(place) FILTER (place = nth), 0) AS complete_through,
       count(place) - count(DISTINCT place) AS replayed_rows, count(*) - count(place) AS untracked_rows,
       (SELECT nullif(max(TRY_CAST(committed_offset_token AS BIGINT)), 0) FROM channel_reports r
        WHERE r.channel_id = d.channel_id AND regexp_full_match(committed_offset_token, '[0-9]{1,18}'))
           AS reported_offset
FROM (SELECT *, dense_rank() OVER (PARTITION BY channel_id ORDER BY place NULLS LAST) AS nth FROM delivery_offsets) d
GROUP BY channel_id
