WITH RECURSIVE written AS (
    SELECT dt, userid, slot_end, client_ms, unnest([60, 300, 900, 3600]) AS gap_seconds
    FROM (
        SELECT * FROM sightings
        WHERE side = 'archive'
        QUALIFY row_number() OVER (PARTITION BY dt, userid ORDER BY slot_end, turn DESC) = 1
    )
    UNION ALL
    (
        SELECT dt, userid, s.slot_end, s.client_ms, gap_seconds
        FROM written w JOIN sightings s USING (dt, userid)
        WHERE side = 'archive' AND s.slot_end > w.slot_end AND s.client_ms - w.client_ms > gap_seconds * 1000
        QUALIFY row_number() OVER (PARTITION BY dt, userid, gap_seconds ORDER BY s.slot_end, turn DESC) = 1
    )
)
SELECT dt, gap_seconds, count(*) AS members, sum(times)::BIGINT AS writes, max(times) AS most_writes
FROM (SELECT dt, userid, gap_seconds, count(*) AS times FROM written GROUP BY ALL)
GROUP BY ALL
