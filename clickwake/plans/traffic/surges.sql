WITH counts AS (
    SELECT app AS appid, floor(epoch(server_time) / 600)::BIGINT AS step, count(*) AS hits
    FROM archive
    WHERE server_time IS NOT NULL AND app IS NOT NULL
    GROUP BY ALL
),
baselines AS (
    SELECT
        w.appid, w.step, w.hits,
        avg(coalesce(b.hits, 0)) AS baseline_mean, stddev_pop(coalesce(b.hits, 0)) AS baseline_sd
    FROM (SELECT *, unnest(range(step - 36, step)) AS earlier FROM counts) w
    LEFT JOIN counts b ON b.appid = w.appid AND b.step = w.earlier
    WHERE w.step - 36 >= (SELECT min(step) FROM counts)
    GROUP BY ALL
)
SELECT appid, epoch_ms((step + 1) * 600000) AS window_end, hits, baseline_mean, baseline_sd
FROM baselines
WHERE hits >= 20 AND hits > baseline_mean + 4 * baseline_sd
