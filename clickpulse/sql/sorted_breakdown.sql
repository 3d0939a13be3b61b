SELECT dimension, name, n, CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, name) AS INTEGER) AS rank FROM (
  SELECT 'event_type' AS dimension, event_type AS name, count(*)::BIGINT AS n FROM event_feed GROUP BY event_type
  UNION ALL SELECT 'device', device, count(*)::BIGINT FROM event_feed WHERE device IS NOT NULL GROUP BY device)
