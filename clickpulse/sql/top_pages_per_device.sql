SELECT * FROM (SELECT device, page_url, n, CAST(row_number() OVER (PARTITION BY device ORDER BY n DESC, page_url) AS INTEGER) AS rank FROM (SELECT device, page_url, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL AND device IS NOT NULL GROUP BY ALL)) WHERE rank <= 20
