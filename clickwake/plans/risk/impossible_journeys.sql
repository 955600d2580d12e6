WITH fixes AS (
    SELECT
        userid, row_number() OVER in_order AS fix_no, lag(server_time) OVER in_order AS from_at,
        server_time AS to_at, lat, lng, lag(lat) OVER in_order AS from_lat, lag(lng) OVER in_order AS from_lng
    FROM (
        SELECT DISTINCT userid, server_time, lat, lng
        FROM archive
        WHERE member IS NOT NULL AND server_time IS NOT NULL AND located
    )
    WINDOW in_order AS (PARTITION BY userid ORDER BY server_time, lat, lng)
)
SELECT
    userid, fix_no, from_at, to_at,
    2 * 6371.0088 * asin(sqrt(
        pow(sin(radians(lat - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(lat)) * pow(sin(radians(lng - from_lng) / 2), 2)
    )) AS km
FROM fixes
WHERE km > 100 AND (from_at = to_at OR km / (epoch(to_at - from_at) / 3600) > 900)
