WITH sent AS (
    SELECT user_id, event_type, "timestamp", session_id, page_url, device, ip_address, metadata, min(received_at) AS received_at, count(*) AS copies,
           trim(regexp_extract(page_url, '^[^?#]*'), ' ') AS page
    FROM event_feed GROUP BY user_id, event_type, "timestamp", session_id, page_url, device, ip_address, metadata
)
SELECT user_id, lower(trim(event_type, ' ')) AS event_type,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
           END AS ts,
       session_id, nfc_normalize(lower(page[1:1] || rtrim(page[2:], '/'))) AS page_url, lower(trim(device, ' ')) AS device, ip_address, metadata, received_at, copies
FROM sent
