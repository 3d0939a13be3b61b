SELECT page_url, device, CAST(count(*) AS BIGINT) AS n FROM event_feed WHERE page_url IS NOT NULL AND device IS NOT NULL GROUP BY ALL
