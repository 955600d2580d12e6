SELECT server_time::DATE AS day, ip, count(*) AS hits
FROM archive
WHERE server_time IS NOT NULL AND address IS NOT NULL
GROUP BY ALL
