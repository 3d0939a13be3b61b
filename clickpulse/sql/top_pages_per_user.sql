SELECT * FROM (SELECT user_id, page_url, n, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n DESC, page_url) AS INTEGER) AS rank FROM (SELECT user_id, page_url, count(*)::BIGINT AS n FROM event_feed WHERE page_url IS NOT NULL GROUP BY ALL)) WHERE rank <= 20
