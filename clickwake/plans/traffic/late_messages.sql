SELECT partition_id, msg_offset, appid, epoch_ms(end_ms) AS window_end, late_ms
FROM lateness
WHERE late_ms >= 0
