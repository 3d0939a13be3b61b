SELECT 'page' AS dimension, page_url AS value, hits, row_number() OVER (ORDER BY hits DESC, page_url DESC)::BIGINT AS rank FROM (SELECT page_url, count(*)::BIGINT AS hits FROM event_feed WHERE page_url IS NOT NULL GROUP BY page_url)
UNION ALL SELECT 'user', user_id, NULL::BIGINT, row_number() OVER (ORDER BY user_id)::BIGINT FROM (SELECT DISTINCT user_id FROM event_feed)
UNION ALL SELECT 'device', device, NULL::BIGINT, row_number() OVER (ORDER BY device)::BIGINT FROM (SELECT DISTINCT device FROM event_feed WHERE device IS NOT NULL)
