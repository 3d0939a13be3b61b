WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), d AS (SELECT epoch_us(received_at) - epoch_us(ts) AS us FROM ev WHERE ts IS NOT NULL)
SELECT CASE WHEN us < 0 THEN 'ahead' WHEN us < 60000000 THEN 'on_time' WHEN us < 3600000000 THEN 'minutes' WHEN us < 86400000000 THEN 'hours' ELSE 'days' END AS bucket,
       count(*)::BIGINT AS n, CAST(trunc(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY 1
