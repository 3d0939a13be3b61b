WITH records AS (SELECT topic, topic_partition, record_offset, min(received_at) AS received_at FROM wire_messages GROUP BY ALL),
lags AS (
    SELECT batch_id, epoch_us(processed_at) - epoch_us(received_at) AS lag
    FROM records JOIN (SELECT DISTINCT * FROM batch_offsets) USING (topic, topic_partition)
    WHERE record_offset BETWEEN first_offset AND last_offset
)
SELECT batch_id, count(*) AS records, CAST(trunc(min(lag) / 1000) AS BIGINT) AS min_lag_ms, CAST(trunc(max(lag) / 1000) AS BIGINT) AS max_lag_ms,
       sum(lag) / count(*) / 1000 AS avg_lag_ms
FROM lags GROUP BY batch_id
