WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
)
SELECT user_id, session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events, count(*) FILTER (WHERE event_type = 'error') AS errors,
       count(DISTINCT page_url) AS pages,
       first(page_url ORDER BY ts, received_at, page_url) FILTER (WHERE page_url IS NOT NULL) AS entry_page,
       first(page_url ORDER BY ts DESC, received_at DESC, page_url DESC) FILTER (WHERE page_url IS NOT NULL) AS exit_page
FROM ev WHERE ts IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id
