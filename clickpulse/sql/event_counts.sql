SELECT event_type, CAST(count(*) AS BIGINT) AS n FROM event_feed GROUP BY event_type
