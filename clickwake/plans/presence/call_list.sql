SELECT dt, fmanager, (row_number() OVER best_first)::INTEGER AS place, userid, points, last_seen
FROM (
    SELECT
        dt, fmanager, userid,
        max(try_cast(fcostscoreaccountpoints AS BIGINT))
            FILTER (regexp_full_match(fcostscoreaccountpoints, '[+-]?[0-9]+')) AS points,
        max(try_cast(time AS BIGINT)) FILTER (regexp_full_match(time, '[+-]?[0-9]+')) AS last_seen
    FROM presence_details
    WHERE fmanager <> ''
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY dt, fmanager ORDER BY points DESC NULLS LAST, last_seen DESC NULLS LAST, userid)
QUALIFY place <= 3
