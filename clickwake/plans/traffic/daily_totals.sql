SELECT
    day, appid, platform, count(*) AS hits,
    count(DISTINCT device) AS devices, count(DISTINCT member) AS members, count(DISTINCT address) AS ips
FROM (
    SELECT server_time::DATE AS day, coalesce(app, -1) AS appid, platform_code AS platform, device, member, address
    FROM archive
    WHERE server_time IS NOT NULL
)
GROUP BY day, CUBE (appid, platform)
