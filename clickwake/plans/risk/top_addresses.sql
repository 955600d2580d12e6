SELECT
    appid, day, (row_number() OVER (PARTITION BY appid, day ORDER BY hits DESC, ip))::INTEGER AS place,
    ip, hits, hits / sum(hits) OVER (PARTITION BY appid, day) AS share
FROM (
    SELECT app AS appid, server_time::DATE AS day, ip, count(*) AS hits
    FROM archive
    WHERE server_time IS NOT NULL AND app IS NOT NULL AND address IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
