SELECT
    partition_id, msg_offset, userid,
    CASE WHEN len(pieces) = 2 AND regexp_matches(pieces[1], '[0-9]') AND regexp_matches(pieces[2], '[0-9]')
        THEN coordinate ELSE '' END AS coordinate,
    storeid, km, coalesce(km > 0 AND km < 5, false)::INTEGER AS isornot
FROM (SELECT *, string_split(rtrim(coordinate, ','), ',') AS pieces FROM store_distances)
