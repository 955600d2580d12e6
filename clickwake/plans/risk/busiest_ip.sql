SELECT window_end, ip, cip, (sum(cip) OVER (PARTITION BY window_end))::BIGINT AS total_hits
FROM (
    SELECT ip, time_bucket(INTERVAL 60 SECOND, arrived_at) + INTERVAL 60 SECOND AS window_end, count(*) AS cip
    FROM topic
    WHERE server_time IS NOT NULL AND ip IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY cip DESC, ip) = 1
