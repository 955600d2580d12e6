WITH shopping AS (
    SELECT DISTINCT userid, pagelevelid, arrived_at, partition_id, msg_offset
    FROM topic
    WHERE member IS NOT NULL AND pagelevelid IN ('4', '5')
),
followed AS (
    SELECT
        *, arrived_at + INTERVAL 1800 SECOND AS due_at,
        lead(arrived_at) OVER (PARTITION BY userid ORDER BY arrived_at, partition_id, msg_offset) AS next_at
    FROM shopping
)
SELECT
    followed.userid, arrived_at AS cart_at, due_at, fmanager,
    CASE WHEN member_profiles.userid IS NULL THEN '0000' ELSE storeid END AS storeid
FROM followed LEFT JOIN member_profiles ON followed.userid = member_profiles.userid
WHERE pagelevelid = '4' AND due_at < coalesce(next_at, (SELECT max(arrived_at) FROM messages))
