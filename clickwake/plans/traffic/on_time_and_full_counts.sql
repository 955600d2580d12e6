SELECT
    appid, epoch_ms(end_ms) AS window_end,
    count(*) FILTER (late_ms IS NULL OR late_ms < 3500) AS on_time, count(*) AS offered
FROM lateness
GROUP BY ALL
