SELECT guid, count(*) AS hits, median((epoch_ms(server_time) - client_ms)::DOUBLE) AS offset_ms
FROM archive
WHERE device IS NOT NULL AND server_time IS NOT NULL AND client_ms IS NOT NULL
GROUP BY guid
