SELECT event_type, n, n / greatest(max(n) OVER (), 1) * 100 AS pct_of_max FROM (SELECT event_type, count(*)::BIGINT AS n FROM event_feed GROUP BY event_type)
