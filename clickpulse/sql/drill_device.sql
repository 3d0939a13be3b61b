WITH e AS (SELECT device, event_type, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL GROUP BY ALL),
p AS (SELECT device, page_url, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL AND page_url IS NOT NULL GROUP BY device, page_url
      QUALIFY row_number() OVER (PARTITION BY device ORDER BY n DESC, page_url) <= 20),
em AS (SELECT device, sum(n)::BIGINT AS total_events, map_from_entries(list((event_type, n) ORDER BY event_type)) AS events FROM e GROUP BY device),
pl AS (SELECT device, list({'name': page_url, 'count': n} ORDER BY n DESC, page_url) AS pages FROM p GROUP BY device)
SELECT device, total_events, events, coalesce(pages, []::STRUCT(name VARCHAR, count BIGINT)[]) AS pages
FROM em LEFT JOIN pl USING (device)
