WITH RECURSIVE uses AS (
    SELECT DISTINCT userid, CASE WHEN trim(guid, '0') <> '' THEN guid END AS guid
    FROM archive
    WHERE member IS NOT NULL
),
reachable AS (
    SELECT userid, userid AS other FROM uses
    UNION
    SELECT r.userid, b.userid FROM reachable r JOIN uses a ON a.userid = r.other JOIN uses b ON b.guid = a.guid
)
SELECT r.userid, min(other) AS cluster_id, count(DISTINCT other) AS members, count(DISTINCT guid) AS devices
FROM reachable r JOIN uses u ON u.userid = r.other
GROUP BY ALL
