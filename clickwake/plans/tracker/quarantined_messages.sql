SELECT
    partition_id, msg_offset, arrived_at,
    CASE WHEN regexp_matches(payload, '[^ \t\n\r]') THEN 'not_object' ELSE 'empty' END AS reason,
    payload
FROM messages
WHERE NOT is_event
UNION ALL
SELECT
    partition_id, msg_offset, arrived_at,
    CASE WHEN client_ms IS NULL THEN 'bad_fronttime' WHEN app IS NULL THEN 'bad_appid' ELSE 'bad_servertime' END,
    payload
FROM topic
WHERE client_ms IS NULL OR app IS NULL OR server_time IS NULL
