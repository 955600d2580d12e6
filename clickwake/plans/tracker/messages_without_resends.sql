SELECT *
FROM (SELECT DISTINCT partition_id, msg_offset, arrived_at, payload FROM messages WHERE payload IS NOT NULL)
WINDOW copies AS (PARTITION BY payload ORDER BY arrived_at, partition_id, msg_offset)
QUALIFY coalesce(arrived_at > lag(arrived_at) OVER copies + INTERVAL 600 SECOND, true)
