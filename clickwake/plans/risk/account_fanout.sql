SELECT
    ip, time_bucket(INTERVAL 600 SECOND, server_time) + INTERVAL 600 SECOND AS window_end,
    count(DISTINCT member) AS members, count(DISTINCT member) FILTER (p.userid IS NULL) AS unknown_members,
    count(DISTINCT device) AS devices, count(*) AS hits
FROM archive LEFT JOIN member_profiles p ON p.userid = member
WHERE server_time IS NOT NULL AND address IS NOT NULL AND member IS NOT NULL
GROUP BY ALL
HAVING members >= 5
