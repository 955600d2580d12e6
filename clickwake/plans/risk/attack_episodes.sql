WITH hot AS (
    SELECT ip, epoch_us(arrived_at) // 60000000 AS step, count(*) AS hits
    FROM topic
    WHERE address IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT
    ip, epoch_ms(min(step) * 60000) AS started_at, epoch_ms((max(step) + 1) * 60000) AS ended_at,
    sum(hits)::BIGINT AS hits, max(hits) AS peak_hits
FROM (SELECT *, step - row_number() OVER (PARTITION BY ip ORDER BY step) AS episode FROM hot)
GROUP BY ip, episode
