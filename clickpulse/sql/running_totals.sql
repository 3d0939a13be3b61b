SELECT 'event_type' AS "grouping", event_type, NULL AS user_id, NULL AS page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY event_type
UNION ALL SELECT 'user_id' AS "grouping", NULL AS event_type, user_id, NULL AS page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY user_id
UNION ALL SELECT 'page_url' AS "grouping", NULL AS event_type, NULL AS user_id, page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY page_url
UNION ALL SELECT 'device' AS "grouping", NULL AS event_type, NULL AS user_id, NULL AS page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY device
UNION ALL SELECT 'page_url,event_type' AS "grouping", event_type, NULL AS user_id, page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY page_url, event_type
UNION ALL SELECT 'page_url,device' AS "grouping", NULL AS event_type, NULL AS user_id, page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL AND device IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY page_url, device
UNION ALL SELECT 'user_id,event_type' AS "grouping", event_type, user_id, NULL AS page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY user_id, event_type
UNION ALL SELECT 'user_id,device' AS "grouping", NULL AS event_type, user_id, NULL AS page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY user_id, device
UNION ALL SELECT 'user_id,page_url' AS "grouping", NULL AS event_type, user_id, page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY user_id, page_url
UNION ALL SELECT 'device,event_type' AS "grouping", event_type, NULL AS user_id, NULL AS page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL AND received_at < TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY device, event_type
