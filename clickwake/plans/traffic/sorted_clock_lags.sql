SELECT server_time::DATE AS day, platform_code AS platform, list_sort(list(epoch_ms(server_time) - client_ms)) AS lags
FROM archive
WHERE server_time IS NOT NULL AND client_ms IS NOT NULL
GROUP BY ALL
