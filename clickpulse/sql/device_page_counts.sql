SELECT device, page_url, CAST(count(*) AS BIGINT) AS n FROM event_feed WHERE device IS NOT NULL AND page_url IS NOT NULL GROUP BY ALL
