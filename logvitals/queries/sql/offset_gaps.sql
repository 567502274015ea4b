-- uses: delivery_offsets
SELECT channel_id, lag(place, 1, 0) OVER in_order + 1 AS first_missing, place - 1 AS last_missing,
       place - first_missing AS missing_count, lag(landed_at) OVER in_order AS landed_before, landed_at AS landed_after
FROM (SELECT channel_id, place, min(landed_at) AS landed_at FROM delivery_offsets WHERE place > 0 GROUP BY 1, 2)
WINDOW in_order AS (PARTITION BY channel_id ORDER BY place)
QUALIFY missing_count > 0
