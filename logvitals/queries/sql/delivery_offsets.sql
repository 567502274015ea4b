SELECT channel_id, landed_at,
       if(regexp_full_match(offset_token, '[0-9]{1,18}'), nullif(TRY_CAST(offset_token AS BIGINT), 0), NULL) AS place
FROM log_deliveries
