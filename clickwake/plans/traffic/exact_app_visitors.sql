SELECT
    app AS appid, time_bucket(INTERVAL 600 SECOND, arrived_at) + INTERVAL 600 SECOND AS window_end,
    count(*) AS hits, count(DISTINCT address) AS ips, count(DISTINCT device) AS devices
FROM topic
WHERE app IS NOT NULL
GROUP BY ALL
