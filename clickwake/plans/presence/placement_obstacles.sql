SELECT
    day,
    CASE
        WHEN p.userid IS NULL THEN 'no_profile'
        WHEN coalesce(storeid, '') = '' THEN 'no_store'
        WHEN storeid NOT IN (SELECT storeid FROM store_locations) THEN 'unknown_store'
        WHEN storeid NOT IN (SELECT storeid FROM stores) THEN 'store_not_located'
        WHEN fixes = 0 THEN 'member_not_located'
        ELSE 'none'
    END AS obstacle,
    count(*) AS members
FROM (
    SELECT server_time::DATE AS day, member, count(lat) AS fixes
    FROM archive
    WHERE member IS NOT NULL AND server_time IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN member_profiles p ON p.userid = member
GROUP BY day, obstacle
