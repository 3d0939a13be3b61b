SELECT page_url, event_type, CAST(count(*) AS BIGINT) AS n FROM event_feed WHERE page_url IS NOT NULL GROUP BY ALL
