WITH ev AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts
    FROM event_feed
), b AS (SELECT *, epoch_us(received_at) // 60000000 AS batch_id FROM ev),
batches AS (SELECT batch_id, count(*) AS c FROM b GROUP BY batch_id),
tot AS (SELECT batch_id, (sum(c) OVER (ORDER BY batch_id))::BIGINT AS total_events FROM batches),
firsts AS (SELECT user_id, min(batch_id) AS batch_id FROM b GROUP BY user_id),
usr AS (SELECT t.batch_id, (SELECT count(*) FROM firsts f WHERE f.batch_id <= t.batch_id)::BIGINT AS total_unique_users FROM batches t),
tc AS (SELECT event_type AS k, batch_id, count(*) AS n FROM b GROUP BY ALL),
types AS (SELECT t.batch_id, map_from_entries(list((k, s) ORDER BY k)) AS event_breakdown
          FROM batches t, LATERAL (SELECT k, sum(n)::BIGINT AS s FROM tc WHERE tc.batch_id <= t.batch_id GROUP BY k) GROUP BY t.batch_id),
dc AS (SELECT device AS k, batch_id, count(*) AS n FROM b WHERE device IS NOT NULL GROUP BY ALL),
devs AS (SELECT t.batch_id, map_from_entries(list((k, s) ORDER BY k)) AS device_counts
         FROM batches t, LATERAL (SELECT k, sum(n)::BIGINT AS s FROM dc WHERE dc.batch_id <= t.batch_id GROUP BY k) GROUP BY t.batch_id),
-- Window writes: one per (window, batch); runs break where writes are more than 60 batches apart.
wd AS (SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS window_start, batch_id, count(*) AS total,
              count(*) FILTER (WHERE event_type = 'error') AS errors FROM b WHERE ts IS NOT NULL GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(batch_id) OVER w IS NULL OR batch_id - lag(batch_id) OVER w > 60 THEN 1 ELSE 0 END AS brk
      FROM wd WINDOW w AS (PARTITION BY window_start ORDER BY batch_id)),
r AS (SELECT *, sum(brk) OVER (PARTITION BY window_start ORDER BY batch_id) AS run FROM g),
c AS (SELECT window_start, batch_id,
             sum(total) OVER (PARTITION BY window_start, run ORDER BY batch_id) AS ct,
             sum(errors) OVER (PARTITION BY window_start, run ORDER BY batch_id) AS ce FROM r),
-- At snapshot t a window is live through its latest write p <= t when t - p <= 60.
lv AS (SELECT t.batch_id AS snap, c.window_start, c.ct, c.ce
       FROM batches t JOIN c ON c.batch_id <= t.batch_id AND c.batch_id >= t.batch_id - 60
       QUALIFY row_number() OVER (PARTITION BY t.batch_id, c.window_start ORDER BY c.batch_id DESC) = 1),
errs AS (SELECT snap AS batch_id, sum(ce)::BIGINT AS total_errors,
                arg_max(CASE WHEN ce > 0 THEN CAST(printf('%.4f', ce / ct) AS DOUBLE) ELSE 0.0 END, window_start) AS error_rate
         FROM lv GROUP BY snap)
SELECT t.batch_id, make_timestamp((t.batch_id + 1) * 60000000) AS snapshot_ts, tot.total_events, usr.total_unique_users,
       coalesce(errs.total_errors, 0)::BIGINT AS total_errors, coalesce(errs.error_rate, 0.0) AS error_rate,
       types.event_breakdown, coalesce(devs.device_counts, MAP {}::MAP(VARCHAR, BIGINT)) AS device_counts,
       make_timestamp((t.batch_id + 1) * 60000000) + INTERVAL 7 DAY AS expires_at
FROM batches t JOIN tot USING (batch_id) JOIN usr USING (batch_id) JOIN types USING (batch_id)
LEFT JOIN devs USING (batch_id) LEFT JOIN errs USING (batch_id)
