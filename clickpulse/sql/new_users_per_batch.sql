WITH b AS (SELECT user_id, (epoch_us(received_at) // 60000000) AS batch_id FROM event_feed),
f AS (SELECT user_id, min(batch_id) AS batch_id FROM b GROUP BY user_id),
n AS (SELECT batch_id, count(*) AS new_users FROM f GROUP BY batch_id),
a AS (SELECT DISTINCT batch_id FROM b)
SELECT a.batch_id, coalesce(n.new_users, 0)::BIGINT AS new_users,
       (sum(coalesce(n.new_users, 0)) OVER (ORDER BY a.batch_id))::BIGINT AS total_users
FROM a LEFT JOIN n USING (batch_id)
