SELECT word, time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS window_end, count(*) AS count
FROM (
    SELECT arrived_at, unnest(string_split(body, ' ')) AS word
    FROM (SELECT *, rtrim(regexp_replace(line, '[\t\n\v\f\r]', ' ', 'g'), ' ') AS body FROM texts)
    WHERE line = '' OR body <> ''
)
GROUP BY ALL
