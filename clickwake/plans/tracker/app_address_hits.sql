SELECT
    app AS appid, time_bucket(INTERVAL 30 SECOND, client_time) + INTERVAL 30 SECOND AS window_end,
    count(*) AS hits, count(ip) AS cip
FROM topic
WHERE app IS NOT NULL AND client_ms IS NOT NULL
GROUP BY ALL
