WITH timed AS (SELECT guid, client_ms, member FROM archive WHERE device IS NOT NULL AND client_ms IS NOT NULL),
sign_ins AS (SELECT guid, client_ms, min(member) AS userid FROM timed WHERE member IS NOT NULL GROUP BY ALL),
given AS (
    SELECT userid, count(*) AS hits
    FROM timed g ASOF JOIN sign_ins s ON s.guid = g.guid AND s.client_ms >= g.client_ms
    WHERE g.member IS NULL AND s.client_ms - g.client_ms <= 1800000
    GROUP BY ALL
)
SELECT userid, own_hits, coalesce(hits, 0) AS guest_hits
FROM (SELECT member AS userid, count(*) AS own_hits FROM timed WHERE member IS NOT NULL GROUP BY ALL)
LEFT JOIN given USING (userid)
