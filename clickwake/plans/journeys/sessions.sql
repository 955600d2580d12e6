WITH marked AS (
    SELECT *, coalesce(client_ms - lag(client_ms) OVER (PARTITION BY guid ORDER BY client_ms) > 1800000, true) AS opens
    FROM archive
    WHERE device IS NOT NULL AND client_ms IS NOT NULL
)
SELECT
    guid, min(client_time) AS started_at, max(client_time) AS ended_at, count(*) AS hits,
    count(DISTINCT nullif(curpageurl, '')) AS pages, count(DISTINCT member) AS members
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY guid ORDER BY client_ms) AS session_no FROM marked)
GROUP BY guid, session_no
