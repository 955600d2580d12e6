WITH matched AS (
    SELECT userid, copies, storeid, km
    FROM (SELECT userid, lat, lng, count(*) AS copies FROM archive WHERE member IS NOT NULL AND located GROUP BY ALL),
    LATERAL (
        SELECT storeid, 2 * 6371.0088 * asin(sqrt(
            pow(sin(radians(store_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(store_lat)) * pow(sin(radians(store_lng - lng) / 2), 2)
        )) AS km
        FROM stores
        ORDER BY km, storeid
        LIMIT 1
    )
)
SELECT
    m.userid, m.storeid, sum(copies)::BIGINT AS hits,
    sum(CASE WHEN km > 0 AND km < 5 THEN copies ELSE 0 END)::BIGINT AS hits_inside,
    min(km) AS min_km, coalesce(p.storeid = m.storeid, false) AS is_own
FROM matched m LEFT JOIN member_profiles p ON p.userid = m.userid
GROUP BY ALL
