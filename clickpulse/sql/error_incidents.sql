WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), w AS (SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS window_start, count(*)::BIGINT AS total, count(*) FILTER (WHERE event_type = 'error')::BIGINT AS errors FROM ev WHERE ts IS NOT NULL GROUP BY 1),
r AS (SELECT window_start, total, errors, CASE WHEN errors > 0 THEN CAST(printf('%.4f', errors / total) AS DOUBLE) ELSE 0.0 END AS rate FROM w),
danger AS (SELECT *, epoch_us(window_start) // 60000000 - row_number() OVER (ORDER BY window_start) AS run FROM r WHERE rate > 0.05)
SELECT min(window_start) AS started_at, max(window_start) + INTERVAL 1 MINUTE AS ended_at, count(*) AS windows,
       sum(total)::BIGINT AS total, sum(errors)::BIGINT AS errors, max(rate) AS peak_rate
FROM danger GROUP BY run
