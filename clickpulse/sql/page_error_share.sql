SELECT page_url, CAST(count(*) AS BIGINT) AS hits, CAST(count(*) FILTER (WHERE event_type = 'error') AS BIGINT) AS errors,
       CASE WHEN count(*) FILTER (WHERE event_type = 'error') > 0 THEN CAST(printf('%.4f', count(*) FILTER (WHERE event_type = 'error') / count(*)) AS DOUBLE) ELSE 0.0 END AS error_share
FROM event_feed WHERE page_url IS NOT NULL GROUP BY page_url
