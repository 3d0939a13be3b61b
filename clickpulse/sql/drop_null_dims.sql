SELECT user_id, event_type, "timestamp", session_id, page_url, device, ip_address, metadata, topic, received_at FROM event_feed WHERE page_url IS NOT NULL AND device IS NOT NULL
