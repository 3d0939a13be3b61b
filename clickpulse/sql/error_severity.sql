WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), w AS (SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS window_start, count(*)::BIGINT AS total, count(*) FILTER (WHERE event_type = 'error')::BIGINT AS errors FROM ev WHERE ts IS NOT NULL GROUP BY 1),
r AS (SELECT window_start, CASE WHEN errors > 0 THEN CAST(printf('%.4f', errors / total) AS DOUBLE) ELSE 0.0 END AS rate FROM w)
SELECT window_start, rate,
       CASE WHEN rate > 0.05 THEN 'danger' WHEN rate > 0 THEN 'warning' ELSE 'success' END AS severity,
       CASE WHEN rate * 100 * 4 = floor(rate * 100 * 4) AND CAST(floor(rate * 100 * 4) AS BIGINT) % 2 = 1 THEN round(rate * 100, 1)
            ELSE CAST(printf('%.1f', rate * 100) AS DOUBLE) END AS rate_pct
FROM r
