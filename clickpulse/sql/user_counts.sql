SELECT user_id, CAST(count(*) AS BIGINT) AS total FROM event_feed GROUP BY user_id
