WITH e AS (SELECT page_url, event_type, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL GROUP BY ALL),
d AS (SELECT page_url, device, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL AND device IS NOT NULL GROUP BY ALL),
em AS (SELECT page_url, sum(n)::BIGINT AS total_hits, map_from_entries(list((event_type, n) ORDER BY event_type)) AS events FROM e GROUP BY page_url),
dm AS (SELECT page_url, map_from_entries(list((device, n) ORDER BY device)) AS devices FROM d GROUP BY page_url)
SELECT page_url, total_hits, events, coalesce(devices, MAP {}::MAP(VARCHAR, BIGINT)) AS devices FROM em LEFT JOIN dm USING (page_url)
