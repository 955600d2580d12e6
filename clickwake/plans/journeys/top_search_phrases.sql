WITH searches AS (
    SELECT
        server_time::DATE AS day, device,
        trim(regexp_replace(lower(keyword), '[ \t\n\r\x{3000}]+', ' ', 'g'), ' ') AS phrase
    FROM archive
    WHERE server_time IS NOT NULL AND phrase <> ''
)
SELECT
    day, (row_number() OVER (PARTITION BY day ORDER BY devices DESC, hits DESC, phrase))::INTEGER AS place,
    phrase, devices, hits
FROM (SELECT day, phrase, count(DISTINCT device) AS devices, count(*) AS hits FROM searches GROUP BY ALL)
QUALIFY place <= 20
