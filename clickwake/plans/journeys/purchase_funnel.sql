WITH steps AS (
    SELECT server_time::DATE AS day, app AS appid, guid, pagelevelid AS level, client_ms
    FROM archive
    WHERE server_time IS NOT NULL AND client_ms IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL
),
viewing AS (SELECT day, appid, guid, min(client_ms) AS viewed_ms FROM steps WHERE level = '3' GROUP BY ALL),
carting AS (
    SELECT day, appid, guid, min(client_ms) AS carted_ms
    FROM steps JOIN viewing USING (day, appid, guid)
    WHERE level = '4' AND client_ms > viewed_ms
    GROUP BY ALL
),
ordering AS (
    SELECT day, appid, guid, min(client_ms) AS ordered_ms
    FROM steps JOIN carting USING (day, appid, guid)
    WHERE level = '5' AND client_ms > carted_ms
    GROUP BY ALL
)
SELECT day, appid, count(*) AS viewed, count(carted_ms) AS carted, count(ordered_ms) AS ordered
FROM viewing LEFT JOIN carting USING (day, appid, guid) LEFT JOIN ordering USING (day, appid, guid)
GROUP BY ALL
