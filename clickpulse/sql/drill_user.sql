WITH e AS (SELECT user_id, event_type, count(*)::BIGINT AS n FROM event_feed GROUP BY ALL),
d AS (SELECT user_id, device, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL GROUP BY ALL),
p AS (SELECT user_id, page_url, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL GROUP BY user_id, page_url
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, page_url) <= 20),
em AS (SELECT user_id, sum(n)::BIGINT AS total_events, map_from_entries(list((event_type, n) ORDER BY event_type)) AS events FROM e GROUP BY user_id),
dm AS (SELECT user_id, map_from_entries(list((device, n) ORDER BY device)) AS devices FROM d GROUP BY user_id),
pl AS (SELECT user_id, list({'name': page_url, 'count': n} ORDER BY n DESC, page_url) AS pages FROM p GROUP BY user_id)
SELECT user_id, total_events, events, coalesce(devices, MAP {}::MAP(VARCHAR, BIGINT)) AS devices,
       coalesce(pages, []::STRUCT(name VARCHAR, count BIGINT)[]) AS pages
FROM em LEFT JOIN dm USING (user_id) LEFT JOIN pl USING (user_id)
