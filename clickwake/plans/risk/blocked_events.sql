WITH blocks AS (
    SELECT ip, time_bucket(INTERVAL 1 MINUTE, arrived_at) + INTERVAL 1 MINUTE AS starts_at
    FROM topic
    WHERE address IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20
),
judged AS (
    SELECT partition_id, msg_offset, arrived_at, ip, (
        SELECT max(starts_at) + INTERVAL 600 SECOND FROM blocks
        WHERE blocks.ip = topic.ip AND arrived_at >= starts_at AND arrived_at < starts_at + INTERVAL 600 SECOND
    ) AS blocked_until
    FROM topic
)
SELECT partition_id, msg_offset, arrived_at, ip, blocked_until IS NOT NULL AS blocked, blocked_until FROM judged
