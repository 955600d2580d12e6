WITH windows AS (
    SELECT room, epoch_us(arrived_at) // 10000000 + 1 AS step, avg(temperature) AS mean FROM readings GROUP BY ALL
),
gaps AS (
    SELECT *, lead(step) OVER in_order AS next_step, lead(mean) OVER in_order AS next_mean
    FROM windows
    WINDOW in_order AS (PARTITION BY room ORDER BY step)
    QUALIFY next_step - step - 1 BETWEEN 1 AND 6
)
SELECT room, epoch_ms(step * 10000) AS window_end, mean AS avg_temp, false AS filled FROM windows
UNION ALL
SELECT room, epoch_ms(absent * 10000), mean + (next_mean - mean) * (absent - step) / (next_step - step), true
FROM (SELECT *, unnest(range(step + 1, next_step)) AS absent FROM gaps)
