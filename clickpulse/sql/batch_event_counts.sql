SELECT (epoch_us(received_at) // 60000000) AS batch_id, make_timestamp(((epoch_us(received_at) // 60000000) + 1) * 60000000) AS processed_at, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'error')::BIGINT AS errors, count(DISTINCT user_id)::BIGINT AS users
FROM event_feed GROUP BY 1, 2
