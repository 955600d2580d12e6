SELECT
    '1s count' AS label, time_bucket(INTERVAL 1 SECOND, arrived_at) + INTERVAL 1 SECOND AS window_end,
    sum(len(regexp_extract_all(lower(payload), '[a-z0-9_]+')))::BIGINT AS tokens
FROM messages
GROUP BY ALL
HAVING tokens > 0
