SELECT
    app AS appid, time_bucket(INTERVAL 3600 SECOND, server_time) + INTERVAL 3600 SECOND AS window_end, count(*) AS hits
FROM archive
WHERE server_time IS NOT NULL AND app IS NOT NULL
GROUP BY ALL
