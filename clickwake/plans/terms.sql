-- The typed tables that all statements build on. Times are UTC without a zone.
messages AS NOT MATERIALIZED (
    SELECT
        partition_id, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
        CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_event
    FROM tracker_messages
),
raw_hits AS NOT MATERIALIZED (
    SELECT
        'topic' AS side, partition_id, msg_offset, arrived_at, payload,
        j ->> 'servertime' AS servertime, j ->> 'fronttime' AS fronttime, j ->> 'ip' AS ip,
        j ->> 'guid' AS guid, j ->> 'userid' AS userid, j ->> 'platform' AS platform,
        j ->> 'biztype' AS biztype, j ->> 'logtype' AS logtype, j ->> 'referurl' AS referurl,
        j ->> 'curpageurl' AS curpageurl, j ->> 'pagelevelid' AS pagelevelid, j ->> 'viewid' AS viewid,
        j ->> 'viewparam' AS viewparam, j ->> 'clickid' AS clickid, j ->> 'clickparam' AS clickparam,
        j ->> 'os' AS os, j ->> 'display' AS display, j ->> 'downchann' AS downchann,
        j ->> 'appversion' AS appversion, j ->> 'devicetype' AS devicetype, j ->> 'nettype' AS nettype,
        j ->> 'coordinate' AS coordinate, j ->> 'hserecomkey' AS hserecomkey, j ->> 'hseextend' AS hseextend,
        j ->> 'hseepread' AS hseepread, j ->> 'searchengine' AS searchengine, j ->> 'keyword' AS keyword,
        j ->> 'chansource' AS chansource, j ->> 'search' AS search, j ->> 'platformid' AS platformid,
        j ->> 'appid' AS appid
    FROM (SELECT *, CASE WHEN is_event THEN payload END AS j FROM messages WHERE is_event)
    UNION ALL BY NAME
    SELECT 'archive' AS side, * FROM tracker_archive
),
cast_hits AS NOT MATERIALIZED (
    SELECT
        *,
        try_strptime(servertime, '%Y-%m-%d %H:%M:%S') AS any_time,
        CASE WHEN regexp_full_match(fronttime, '[+-]?[0-9]+') THEN try_cast(fronttime AS BIGINT) END AS any_ms,
        CASE WHEN regexp_full_match(appid, '[+-]?[0-9]+') THEN try_cast(appid AS BIGINT) END AS any_app,
        CASE WHEN regexp_full_match(platform, '[+-]?[0-9]+') THEN try_cast(platform AS BIGINT) END AS any_platform,
        [
            CASE WHEN regexp_full_match(piece, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(piece AS DOUBLE) END
            FOR piece IN string_split(rtrim(coordinate, ','), ',')
        ] AS degrees
    FROM raw_hits
),
typed_hits AS NOT MATERIALIZED (
    SELECT
        *,
        CASE WHEN strftime(any_time, '%Y-%m-%d %H:%M:%S') = servertime THEN any_time END AS server_time,
        CASE WHEN any_ms BETWEEN 1 AND 9999999999999 THEN any_ms END AS client_ms,
        epoch_ms(client_ms) AS client_time,
        CASE WHEN any_app > 0 THEN any_app END AS app,
        CASE WHEN any_platform BETWEEN 1 AND 5 THEN any_platform ELSE 0 END::INTEGER AS platform_code,
        CASE WHEN length(userid) >= 10 THEN userid END AS member,
        nullif(guid, '') AS device,
        nullif(ip, '') AS address,
        len(degrees) = 2 AND abs(degrees[1]) <= 90 AND abs(degrees[2]) <= 180
            AND (degrees[1] <> 0 OR degrees[2] <> 0) AS located,
        CASE WHEN located THEN degrees[1] END AS lat,
        CASE WHEN located THEN degrees[2] END AS lng
    FROM cast_hits
),
topic AS NOT MATERIALIZED (SELECT * FROM typed_hits WHERE side = 'topic'),
archive AS NOT MATERIALIZED (SELECT * FROM typed_hits WHERE side = 'archive'),
stores AS (
    SELECT storeid, try_cast(latitude AS DOUBLE) AS store_lat, try_cast(longitude AS DOUBLE) AS store_lng
    FROM store_locations
    WHERE storeid <> ''
        AND regexp_full_match(latitude, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND regexp_full_match(longitude, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND abs(store_lat) <= 90 AND abs(store_lng) <= 180 AND (store_lat <> 0 OR store_lng <> 0)
),
readings AS (
    SELECT
        line_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
        split_part(line, ',', 1) AS room, try_cast(split_part(line, ',', 2) AS DOUBLE) AS temperature
    FROM sensor_lines
    WHERE regexp_full_match(split_part(line, ',', 2), ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(temperature)
),
texts AS (SELECT make_timestamp(epoch_us(arrived_at)) AS arrived_at, line FROM text_lines)
