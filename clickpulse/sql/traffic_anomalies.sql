WITH hours AS (
    SELECT unnest(generate_series(date_trunc('day', min(received_at)), date_trunc('day', max(received_at)) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_start FROM event_feed
), counts AS (SELECT event_type, date_trunc('hour', received_at) AS hour_start, count(*) AS n FROM event_feed GROUP BY ALL),
filled AS (
    SELECT event_type, hour_start, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT event_type FROM event_feed) CROSS JOIN hours LEFT JOIN counts USING (event_type, hour_start)
), compared AS (SELECT *, median(n) OVER (PARTITION BY event_type, hour(hour_start)) AS usual FROM filled)
SELECT *, abs(n - usual) > 4 * CASE WHEN usual < 1 THEN 1 ELSE sqrt(usual) END AS unusual FROM compared
