WITH timed AS (SELECT * FROM archive WHERE device IS NOT NULL AND client_ms IS NOT NULL),
touches AS (
    SELECT guid, client_ms, hserecomkey, coalesce(chansource, '') AS chansource FROM timed WHERE hserecomkey <> ''
),
credited AS (
    SELECT hserecomkey, chansource
    FROM (SELECT DISTINCT guid, client_ms FROM timed WHERE pagelevelid = '5' AND logtype = 'view') o
    JOIN touches t ON t.guid = o.guid AND o.client_ms - t.client_ms BETWEEN 0 AND 86400000
    QUALIFY row_number() OVER (PARTITION BY o.guid, o.client_ms ORDER BY t.client_ms DESC, hserecomkey, chansource) = 1
)
SELECT hserecomkey, chansource, devices, coalesce(won, 0) AS orders
FROM (SELECT hserecomkey, chansource, count(DISTINCT guid) AS devices FROM touches GROUP BY ALL)
LEFT JOIN (SELECT hserecomkey, chansource, count(*) AS won FROM credited GROUP BY ALL) USING (hserecomkey, chansource)
