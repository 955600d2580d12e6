SELECT storeid, window_end, count(DISTINCT member) AS members
FROM (
    SELECT
        member, CASE WHEN p.userid IS NULL THEN '0000' ELSE p.storeid END AS storeid,
        time_bucket(INTERVAL 60 SECOND, arrived_at) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
    FROM topic LEFT JOIN member_profiles p ON p.userid = member
    WHERE member IS NOT NULL
)
GROUP BY ALL
