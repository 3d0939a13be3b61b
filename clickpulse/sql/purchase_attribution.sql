WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), brought AS (
    SELECT user_id, ts, received_at, json_extract_string(metadata, '$.referrer') AS referrer FROM ev
    WHERE ts IS NOT NULL AND CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' AND json_type(metadata, '$.referrer') = 'VARCHAR' END
), latest AS (
    -- Of the rows of one user and time, the one that counts.
    SELECT user_id, ts, referrer FROM brought QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY received_at DESC, referrer DESC) = 1
)
SELECT p.ts::DATE AS date, b.referrer, count(*) AS purchases, count(DISTINCT p.user_id) AS users
FROM (SELECT user_id, ts FROM ev WHERE ts IS NOT NULL AND event_type = 'purchase') p
ASOF LEFT JOIN latest b ON p.user_id = b.user_id AND p.ts >= b.ts GROUP BY ALL
