WITH d AS (
SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'event_type' AS "grouping", event_type, NULL AS user_id, NULL AS page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed GROUP BY (epoch_us(received_at) // 60000000), event_type
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'user_id' AS "grouping", NULL AS event_type, user_id, NULL AS page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed GROUP BY (epoch_us(received_at) // 60000000), user_id
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'page_url' AS "grouping", NULL AS event_type, NULL AS user_id, page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL GROUP BY (epoch_us(received_at) // 60000000), page_url
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'device' AS "grouping", NULL AS event_type, NULL AS user_id, NULL AS page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL GROUP BY (epoch_us(received_at) // 60000000), device
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'page_url,event_type' AS "grouping", event_type, NULL AS user_id, page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL GROUP BY (epoch_us(received_at) // 60000000), page_url, event_type
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'page_url,device' AS "grouping", NULL AS event_type, NULL AS user_id, page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL AND device IS NOT NULL GROUP BY (epoch_us(received_at) // 60000000), page_url, device
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'user_id,event_type' AS "grouping", event_type, user_id, NULL AS page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed GROUP BY (epoch_us(received_at) // 60000000), user_id, event_type
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'user_id,device' AS "grouping", NULL AS event_type, user_id, NULL AS page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL GROUP BY (epoch_us(received_at) // 60000000), user_id, device
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'user_id,page_url' AS "grouping", NULL AS event_type, user_id, page_url, NULL AS device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL GROUP BY (epoch_us(received_at) // 60000000), user_id, page_url
UNION ALL SELECT (epoch_us(received_at) // 60000000) AS batch_id, 'device,event_type' AS "grouping", event_type, NULL AS user_id, NULL AS page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL GROUP BY (epoch_us(received_at) // 60000000), device, event_type
)
SELECT NULL::BIGINT AS batch_id, "grouping", event_type, user_id, page_url, device, sum(n)::BIGINT AS n FROM d
WHERE make_timestamp(batch_id * 60000000) < TIMESTAMP '2026-03-09 00:00:00' GROUP BY ALL
UNION ALL SELECT batch_id, "grouping", event_type, user_id, page_url, device, n FROM d
WHERE make_timestamp(batch_id * 60000000) >= TIMESTAMP '2026-03-09 00:00:00'
