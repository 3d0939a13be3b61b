WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), l AS (SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS window_start, event_type,
       (epoch_us(received_at) // 60000000) * 60000000 >= epoch_us(make_timestamp((epoch_us(ts) // 60000000) * 60000000)) + 60000000 AS late FROM ev WHERE ts IS NOT NULL),
a AS (SELECT window_start, count(*) FILTER (WHERE late)::BIGINT AS late_rows, count(*)::BIGINT AS total, count(*) FILTER (WHERE event_type = 'error')::BIGINT AS errors FROM l GROUP BY 1)
SELECT window_start, late_rows, total, errors, CASE WHEN errors > 0 THEN CAST(printf('%.4f', errors / total) AS DOUBLE) ELSE 0.0 END AS rate FROM a WHERE late_rows > 0
