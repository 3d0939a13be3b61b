WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), entry AS (
    SELECT user_id, ts AS entered, page_url AS entry_page FROM ev WHERE ts IS NOT NULL AND event_type = 'page_view' AND page_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, received_at, page_url) = 1
), submit AS (
    SELECT user_id, min(ts) AS submitted FROM ev JOIN entry USING (user_id) WHERE event_type = 'form_submit' AND ts > entered GROUP BY user_id
), purchase AS (
    SELECT DISTINCT user_id FROM ev JOIN submit USING (user_id) WHERE event_type = 'purchase' AND ts > submitted
)
SELECT entry_page, count(*) AS users, count(s.user_id) AS submitted, count(p.user_id) AS purchased
FROM entry e LEFT JOIN submit s ON e.user_id = s.user_id LEFT JOIN purchase p ON e.user_id = p.user_id GROUP BY entry_page
