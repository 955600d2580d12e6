SELECT room, silent_from, resumed_at, (epoch_us(until) - epoch_us(silent_from)) // 1000 AS silent_ms
FROM (
    SELECT
        room, arrived_at AS silent_from, lead(arrived_at) OVER (PARTITION BY room ORDER BY arrived_at) AS resumed_at,
        coalesce(resumed_at, max(arrived_at) OVER ()) AS until
    FROM (SELECT DISTINCT room, arrived_at FROM readings)
)
WHERE until > silent_from + INTERVAL 60 SECOND
