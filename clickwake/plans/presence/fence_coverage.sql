SELECT
    storeid, radius_m, count(DISTINCT userid) AS located_members,
    count(DISTINCT userid) FILTER (km > 0 AND km < radius_m / 1000) AS members_inside
FROM (
    SELECT
        storeid, userid, unnest([200, 1000, 5000, 20000]) AS radius_m,
        2 * 6371.0088 * asin(sqrt(
            pow(sin(radians(store_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(store_lat)) * pow(sin(radians(store_lng - lng) / 2), 2)
        )) AS km
    FROM archive JOIN member_profiles USING (userid) JOIN stores USING (storeid)
    WHERE member IS NOT NULL AND located
)
GROUP BY ALL
