SELECT time_bucket(INTERVAL 20 SECOND, client_time) + INTERVAL 20 SECOND AS window_end, count(ip) AS hits
FROM topic
WHERE app IS NOT NULL AND client_ms IS NOT NULL
GROUP BY ALL
