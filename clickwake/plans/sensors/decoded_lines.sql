SELECT
    line_id, make_timestamp(epoch_us(s.arrived_at)) AS arrived_at,
    CASE
        WHEN line IS NULL OR line = '' THEN 'empty'
        WHEN NOT contains(line, ',') THEN 'no_comma'
        WHEN temperature IS NULL THEN 'bad_temperature'
        ELSE 'ok'
    END AS status,
    room, temperature
FROM sensor_lines s LEFT JOIN readings USING (line_id)
