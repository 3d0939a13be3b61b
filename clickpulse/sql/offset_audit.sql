WITH records AS (SELECT DISTINCT topic, topic_partition::BIGINT AS topic_partition, record_offset FROM wire_messages WHERE starts_with(topic, 'events.')),
reads AS (
    SELECT topic, topic_partition, record_offset, count(DISTINCT batch_id) AS batches
    FROM (SELECT topic, topic_partition, batch_id, unnest(generate_series(first_offset, last_offset)) AS record_offset FROM batch_offsets) GROUP BY ALL
), sources AS (SELECT topic, topic_partition FROM records UNION SELECT topic, topic_partition FROM batch_offsets),
met AS (
    SELECT topic, topic_partition, r.record_offset IS NOT NULL AS sent, coalesce(batches, 0) AS batches
    FROM records r FULL JOIN reads USING (topic, topic_partition, record_offset)
)
SELECT topic, topic_partition, count(*) FILTER (sent) AS records, count(*) FILTER (sent AND batches = 0) AS skipped,
       count(*) FILTER (sent AND batches > 1) AS reread, count(*) FILTER (NOT sent) AS absent
FROM sources LEFT JOIN met USING (topic, topic_partition) GROUP BY ALL
