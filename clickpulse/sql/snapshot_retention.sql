WITH store AS (
    SELECT timezone('UTC', CAST(sk AS TIMESTAMPTZ)) AS snapshot_ts, batch_id, total_events, total_unique_users, total_errors, error_rate,
           event_breakdown, device_counts, make_timestamp(ttl * 1000000) AS expires_at
    FROM snapshot_writes QUALIFY row_number() OVER (PARTITION BY sk ORDER BY batch_id DESC) = 1
)
SELECT snapshot_ts, batch_id, expires_at FROM store WHERE expires_at > TIMESTAMP '2026-03-12 00:00:00'
