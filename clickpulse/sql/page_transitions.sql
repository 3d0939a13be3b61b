WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), hits AS (
    SELECT user_id, session_id, page_url AS to_page, lag(page_url) OVER (PARTITION BY user_id, session_id ORDER BY ts, received_at, page_url) AS from_page
    FROM ev WHERE ts IS NOT NULL AND session_id IS NOT NULL AND page_url IS NOT NULL
)
SELECT from_page, to_page, count(*) AS n, count(DISTINCT (user_id, session_id)) AS sessions FROM hits WHERE from_page <> to_page GROUP BY ALL
