SELECT device, CAST(count(*) AS BIGINT) AS n FROM event_feed WHERE device IS NOT NULL GROUP BY device
