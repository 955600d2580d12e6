SELECT
    width_seconds, app AS appid,
    epoch_ms((client_ms // 1000 // width_seconds + 1) * width_seconds * 1000) AS window_end, count(*) AS hits
FROM (SELECT app, client_ms, unnest([30, 600, 3600, 86400]) AS width_seconds FROM archive)
WHERE app IS NOT NULL AND client_ms IS NOT NULL
GROUP BY ALL
