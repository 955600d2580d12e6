SELECT
    room, window_end, count(*) AS readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
    avg(temperature) AS avg_temp, stddev_pop(temperature) AS sd_temp
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, arrived_at) + to_seconds(unnest([10, 20, 30, 40, 50, 60])) AS window_end
    FROM readings
)
GROUP BY ALL
