WITH causes AS (
    SELECT user_id, CASE WHEN json_valid(metadata) THEN metadata END AS m,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed WHERE event_type = 'error'
)
SELECT CASE WHEN json_type(m, '$.code') IN ('BIGINT', 'UBIGINT') THEN CAST(m ->> '$.code' AS BIGINT) END AS code,
       CASE WHEN json_type(m, '$.message') = 'VARCHAR' THEN regexp_replace(m ->> '$.message', '[0-9]+', '#', 'g') END AS message,
       CASE WHEN json_type(m, '$.stack') = 'VARCHAR' THEN regexp_replace(trim(split_part(m ->> '$.stack', chr(10), 1), ' '), '[0-9]+', '#', 'g') END AS origin,
       count(*) AS n, count(DISTINCT user_id) AS users, min(ts) AS first_seen, max(ts) AS last_seen
FROM causes GROUP BY ALL
