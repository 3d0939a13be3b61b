SELECT 'event_type' AS "grouping", event_type, NULL AS user_id, NULL AS page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed GROUP BY event_type
UNION ALL SELECT 'user_id', NULL, user_id, NULL, NULL, count(*)::BIGINT FROM event_feed GROUP BY user_id
UNION ALL SELECT 'page_url', NULL, NULL, page_url, NULL, count(*)::BIGINT FROM event_feed WHERE page_url IS NOT NULL GROUP BY page_url
UNION ALL SELECT 'device', NULL, NULL, NULL, device, count(*)::BIGINT FROM event_feed WHERE device IS NOT NULL GROUP BY device
UNION ALL SELECT 'page_url,event_type', event_type, NULL, page_url, NULL, count(*)::BIGINT FROM event_feed WHERE page_url IS NOT NULL GROUP BY page_url, event_type
UNION ALL SELECT 'page_url,device', NULL, NULL, page_url, device, count(*)::BIGINT FROM event_feed WHERE page_url IS NOT NULL AND device IS NOT NULL GROUP BY page_url, device
UNION ALL SELECT 'user_id,event_type', event_type, user_id, NULL, NULL, count(*)::BIGINT FROM event_feed GROUP BY user_id, event_type
UNION ALL SELECT 'user_id,device', NULL, user_id, NULL, device, count(*)::BIGINT FROM event_feed WHERE device IS NOT NULL GROUP BY user_id, device
UNION ALL SELECT 'user_id,page_url', NULL, user_id, page_url, NULL, count(*)::BIGINT FROM event_feed WHERE page_url IS NOT NULL GROUP BY user_id, page_url
UNION ALL SELECT 'device,event_type', event_type, NULL, NULL, device, count(*)::BIGINT FROM event_feed WHERE device IS NOT NULL GROUP BY device, event_type
