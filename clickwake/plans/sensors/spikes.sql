SELECT line_id, room, arrived_at, temperature, median(temperature) OVER room_minute AS median_temp
FROM readings
WINDOW room_minute AS (PARTITION BY room, date_trunc('minute', arrived_at))
QUALIFY count(*) OVER room_minute >= 5 AND abs(temperature - median_temp) > 10
