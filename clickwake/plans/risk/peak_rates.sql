SELECT
    ip, count(*) AS hits, max(rate) AS peak_hits,
    first(server_time ORDER BY rate DESC, server_time) AS peak_at, max(in_minute) AS busiest_minute_hits
FROM (
    SELECT
        ip, server_time,
        count(*) OVER (PARTITION BY ip ORDER BY server_time RANGE INTERVAL 59 SECOND PRECEDING) AS rate,
        count(*) OVER (PARTITION BY ip, date_trunc('minute', server_time)) AS in_minute
    FROM archive
    WHERE server_time IS NOT NULL AND address IS NOT NULL
)
GROUP BY ip
