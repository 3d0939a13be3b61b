SELECT CAST(count(*) AS BIGINT) AS total_events, CAST(count(DISTINCT user_id) AS BIGINT) AS total_unique_users, CAST(count(DISTINCT page_url) AS BIGINT) AS total_unique_pages FROM event_feed
