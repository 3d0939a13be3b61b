WITH visits AS (SELECT DISTINCT user_id, page_url FROM event_feed WHERE page_url IS NOT NULL),
pages AS (SELECT page_url, count(*) AS visitors FROM visits GROUP BY ALL),
pairs AS (
    SELECT a.page_url, b.page_url AS related_page, count(*) AS common_users
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.page_url <> b.page_url GROUP BY ALL
), scored AS (
    SELECT page_url, related_page, common_users, common_users / (p.visitors + q.visitors - common_users) AS score
    FROM pairs JOIN pages p USING (page_url) JOIN pages q ON q.page_url = related_page
)
SELECT page_url, row_number() OVER (PARTITION BY page_url ORDER BY score DESC, related_page)::INTEGER AS rank, related_page, common_users, score
FROM scored QUALIFY rank <= 10
