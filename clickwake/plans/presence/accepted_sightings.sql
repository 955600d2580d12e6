SELECT dt, userid, slot_end, client_ms AS fronttime, partition_id, msg_offset
FROM accepted
WHERE side = 'topic'
