SELECT page_url, CAST(count(*) AS BIGINT) AS hits FROM event_feed WHERE page_url IS NOT NULL GROUP BY page_url
