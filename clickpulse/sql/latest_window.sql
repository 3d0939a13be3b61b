WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), d AS (SELECT event_type, user_id, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS window_start, make_timestamp(((epoch_us(received_at) // 60000000) + 1) * 60000000) AS p FROM ev WHERE ts IS NOT NULL),
k AS (SELECT window_start, p, count(*) AS n, count(*) FILTER (WHERE event_type = 'error') AS e FROM d WHERE p <= TIMESTAMP '2026-03-15 20:00:00' GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(p) OVER (PARTITION BY window_start ORDER BY p) IS NULL OR p - lag(p) OVER (PARTITION BY window_start ORDER BY p) > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS brk FROM k),
r AS (SELECT *, sum(brk) OVER (PARTITION BY window_start ORDER BY p) AS run FROM g),
last AS (SELECT window_start, max(run) AS run, max(p) AS lastp FROM r GROUP BY ALL HAVING max(p) + INTERVAL 1 HOUR >= TIMESTAMP '2026-03-15 20:00:00'),
live AS (SELECT r.* FROM r JOIN last USING (window_start, run)), a AS (SELECT window_start, sum(n)::BIGINT AS total, sum(e)::BIGINT AS errors FROM live GROUP BY window_start),
rt AS (SELECT window_start, CASE WHEN errors > 0 THEN CAST(printf('%.4f', errors / total) AS DOUBLE) ELSE 0.0 END AS rate FROM a),
s AS (SELECT window_start, min(p) AS p0 FROM live GROUP BY window_start),
u AS (SELECT d.window_start, count(DISTINCT d.user_id) AS uu FROM d JOIN s ON d.window_start = s.window_start AND d.p >= s.p0 AND d.p <= TIMESTAMP '2026-03-15 20:00:00' GROUP BY d.window_start)
SELECT coalesce((SELECT arg_max(rate, window_start) FROM rt), 0.0) AS latest_error_rate,
       coalesce((SELECT arg_max(uu, window_start) FROM u), 0)::BIGINT AS latest_unique_users
