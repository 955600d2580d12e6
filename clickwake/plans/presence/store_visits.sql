WITH steps AS (
    SELECT DISTINCT userid, storeid, arrived_at, partition_id, msg_offset, km > 0 AND km < 5 AS inside
    FROM store_distances
    WHERE km IS NOT NULL
),
marked AS (
    SELECT *, lag(inside) OVER in_order AND arrived_at <= lag(arrived_at) OVER in_order + INTERVAL 1800 SECOND AS stays
    FROM steps
    WINDOW in_order AS (PARTITION BY userid ORDER BY arrived_at, partition_id, msg_offset)
),
numbered AS (
    SELECT *, sum((stays IS NOT TRUE)::INTEGER) OVER in_order AS visit_no
    FROM marked
    WHERE inside
    WINDOW in_order AS (PARTITION BY userid ORDER BY arrived_at, partition_id, msg_offset)
)
SELECT
    userid, visit_no::INTEGER AS visit_no, storeid,
    min(arrived_at) AS entered_at, max(arrived_at) AS last_inside_at, count(*) AS hits
FROM numbered
GROUP BY ALL
