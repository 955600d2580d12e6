SELECT
    room, time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS window_end, avg(temperature) AS avg_temp
FROM readings
GROUP BY ALL
