WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS date FROM ev WHERE ts IS NOT NULL),
firsts AS (SELECT user_id, min(date) AS first_date FROM days GROUP BY user_id)
SELECT first_date, CAST(date - first_date AS INTEGER) AS days_after, count(*) AS users,
       (SELECT count(*) FROM firsts f WHERE f.first_date = firsts.first_date) AS cohort_users
FROM days JOIN firsts USING (user_id) GROUP BY ALL
