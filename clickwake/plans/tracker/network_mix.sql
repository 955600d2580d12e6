SELECT
    platform, nettype, time_bucket(INTERVAL 60 SECOND, arrived_at) + INTERVAL 60 SECOND AS window_end,
    count(*) AS hits, count(ip) AS cip
FROM topic
GROUP BY ALL
