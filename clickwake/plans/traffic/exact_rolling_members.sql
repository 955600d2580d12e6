WITH online AS (
    SELECT DISTINCT app AS appid, server_time::DATE AS day, member
    FROM archive
    WHERE server_time IS NOT NULL AND app IS NOT NULL AND member IS NOT NULL
)
SELECT
    d.appid, d.day, count(*) FILTER (o.day = d.day) AS daily_members, count(DISTINCT member) AS weekly_members
FROM (SELECT DISTINCT appid, day FROM online) d
JOIN online o ON o.appid = d.appid AND o.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
