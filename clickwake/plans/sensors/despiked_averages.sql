SELECT
    room, time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS window_end, avg(temperature) AS avg_temp,
    avg(temperature) FILTER (NOT is_spike) AS clean_temp, count(*) FILTER (is_spike) AS spikes
FROM (
    SELECT *, count(*) OVER peers >= 5 AND abs(temperature - median(temperature) OVER peers) > 10 AS is_spike
    FROM readings
    WINDOW peers AS (PARTITION BY room, date_trunc('minute', arrived_at))
)
GROUP BY ALL
