-- The throttle, one accepted sighting after another, and the presence rows that follow from it.
-- On the topic the clock is the arrival time; in the archive it is the server time.
sightings AS MATERIALIZED (
    SELECT
        side, strftime(clock, '%Y-%m-%d') AS dt, userid,
        time_bucket(INTERVAL 20 SECOND, clock) + INTERVAL 20 SECOND AS slot_end,
        row_number() OVER (ORDER BY clock, partition_id, msg_offset, client_ms, coordinate NULLS FIRST) AS turn,
        client_ms, partition_id, msg_offset, arrived_at, lat, lng
    FROM (SELECT *, CASE side WHEN 'topic' THEN arrived_at ELSE server_time END AS clock FROM typed_hits)
    WHERE member IS NOT NULL AND client_ms IS NOT NULL AND clock IS NOT NULL
),
accepted AS (
    (
        SELECT * FROM sightings
        QUALIFY row_number() OVER (PARTITION BY side, dt, userid ORDER BY slot_end, turn DESC) = 1
    )
    UNION ALL
    (
        SELECT s.*
        FROM accepted a JOIN sightings s USING (side, dt, userid)
        WHERE s.slot_end > a.slot_end AND s.client_ms - a.client_ms > 300000
        QUALIFY row_number() OVER (PARTITION BY s.side, s.dt, s.userid ORDER BY s.slot_end, s.turn DESC) = 1
    )
),
last_accepted AS (
    SELECT
        a.*, p.* EXCLUDE (userid, storeid),
        CASE WHEN p.userid IS NULL THEN '0000' ELSE p.storeid END AS storeid,
        CASE WHEN regexp_full_match(fsbabyage, '[+-]?[0-9]+') THEN try_cast(fsbabyage AS BIGINT) END AS age
    FROM accepted a LEFT JOIN member_profiles p ON p.userid = a.userid
    QUALIFY row_number() OVER (PARTITION BY side, dt, a.userid ORDER BY slot_end DESC) = 1
),
presence AS (
    SELECT
        side, userid, fmanager, phonenumber, fmemberlevel, fphoto, fcostscoreaccountpoints, storeid,
        client_ms::VARCHAR AS time, coalesce(km > 0 AND km < 5, false)::INTEGER AS isornot, 1 AS state,
        CASE
            WHEN age BETWEEN 0 AND 10 THEN '0'
            WHEN age BETWEEN 11 AND 12 THEN '1'
            WHEN age BETWEEN 13 AND 36 THEN '2'
            WHEN age BETWEEN 37 AND 168 THEN '3'
            ELSE '4'
        END AS usertyper,
        fuserlevel, dt, fnickname
    FROM (
        SELECT *, 2 * 6371.0088 * asin(sqrt(
            pow(sin(radians(store_lat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(store_lat)) * pow(sin(radians(store_lng - lng) / 2), 2)
        )) AS km
        FROM last_accepted LEFT JOIN stores USING (storeid)
    )
),
store_distances AS (
    SELECT *, 2 * 6371.0088 * asin(sqrt(
        pow(sin(radians(store_lat - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(store_lat)) * pow(sin(radians(store_lng - lng) / 2), 2)
    )) AS km
    FROM (
        SELECT t.*, CASE WHEN p.userid IS NULL THEN '0000' ELSE p.storeid END AS storeid
        FROM topic t LEFT JOIN member_profiles p ON p.userid = t.userid
        WHERE member IS NOT NULL
    )
    LEFT JOIN stores USING (storeid)
)
