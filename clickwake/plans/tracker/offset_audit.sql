WITH offsets AS (
    SELECT
        partition_id, msg_offset, count(*) AS copies,
        coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1, 0) AS gap
    FROM tracker_messages
    GROUP BY partition_id, msg_offset
)
SELECT
    partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(copies)::BIGINT AS deliveries, sum(copies - 1)::BIGINT AS redelivered,
    count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing, max(gap) AS longest_gap
FROM offsets
GROUP BY ALL
