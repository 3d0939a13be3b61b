WITH spaced AS (
    SELECT batch_id, written_at, total_events, total_unique_users, lag(batch_id) OVER w AS previous_batch_id,
           lag(total_events) OVER w AS previous_total_events, lag(total_unique_users) OVER w AS previous_total_unique_users
    FROM snapshot_writes WINDOW w AS (ORDER BY batch_id)
)
SELECT * FROM spaced WHERE total_events < previous_total_events OR total_unique_users < previous_total_unique_users
