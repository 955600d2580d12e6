WITH seen AS (SELECT * FROM topic WHERE member IS NOT NULL AND client_ms IS NOT NULL)
SELECT
    'CURT_' || strftime(arrived_at, '%Y%m%d') || '_' || userid AS state_key,
    client_ms AS last_seen, arrived_at AS written_at,
    (SELECT max(arrived_at) FROM seen) >= arrived_at + INTERVAL 86400 SECOND AS expired
FROM seen
QUALIFY row_number() OVER (PARTITION BY state_key ORDER BY client_ms DESC, arrived_at DESC) = 1
