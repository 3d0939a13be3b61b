WITH sent AS (SELECT DISTINCT user_id, event_type, "timestamp", session_id, page_url, device, ip_address, metadata FROM event_feed WHERE event_type = 'purchase'),
orders AS (
    SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM sent
    WHERE CASE WHEN json_valid(metadata) THEN json_type(metadata, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND json_type(metadata, '$.currency') = 'VARCHAR' END
)
SELECT ts::DATE AS date, json_extract_string(metadata, '$.currency') AS currency, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       sum(coalesce(list_sum([CASE WHEN json_type(line, '$.qty') IN ('BIGINT', 'UBIGINT') THEN CAST(line ->> '$.qty' AS BIGINT) END
                              FOR line IN CAST(CASE WHEN json_type(metadata, '$.lines') = 'ARRAY' THEN metadata -> '$.lines' END AS JSON[])]), 0))::BIGINT AS units,
       sum(CAST(metadata ->> '$.amount' AS DOUBLE)) AS revenue
FROM orders GROUP BY ALL
