SELECT device, n, CAST(printf('%.1f', n / sum(n) OVER () * 100) AS DOUBLE) AS pct FROM (SELECT device, count(*)::BIGINT AS n FROM event_feed WHERE device IS NOT NULL GROUP BY device)
