SELECT topic, topic_partition, record_offset, received_at, value FROM wire_messages WHERE starts_with(topic, 'events.')
