SELECT ip, time_bucket(INTERVAL 60 SECOND, arrived_at) + INTERVAL 60 SECOND AS window_end, count(ip) AS cip
FROM topic
WHERE server_time IS NOT NULL
GROUP BY ALL
