-- The plausible events, each with how far event time was past its window when it arrived.
lateness AS (
    SELECT
        partition_id, msg_offset, app AS appid, client_ms // 30000 * 30000 + 30000 AS end_ms,
        max(client_ms) OVER earlier - end_ms AS late_ms
    FROM topic
    WHERE app IS NOT NULL AND client_time <= arrived_at + INTERVAL 20 SECOND
    WINDOW earlier AS (ORDER BY arrived_at, partition_id, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
