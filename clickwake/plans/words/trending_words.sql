WITH counts AS (
    SELECT time_bucket(INTERVAL 60 SECOND, arrived_at) + INTERVAL 60 SECOND AS window_end, word, count(*) AS uses
    FROM (SELECT arrived_at, unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM texts)
    GROUP BY ALL
),
compared AS (
    SELECT c.*, coalesce(p.uses, 0) AS previous_uses
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.window_end = c.window_end - INTERVAL 60 SECOND
)
SELECT
    window_end, (row_number() OVER (PARTITION BY window_end ORDER BY previous_uses - uses, word))::INTEGER AS place,
    word, uses, previous_uses
FROM compared
WHERE uses > previous_uses
QUALIFY place <= 10
