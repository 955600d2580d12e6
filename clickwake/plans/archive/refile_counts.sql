WITH filed AS (
    SELECT
        [days, hours, ten_min] AS origin,
        CASE WHEN server_time IS NULL THEN origin
            ELSE [strftime(server_time, '%Y%m%d'), servertime[12:13], servertime[15] || '0'] END AS home,
        [
            servertime, fronttime, ip, guid, userid, platform, biztype, logtype, referurl, curpageurl,
            pagelevelid, viewid, viewparam, clickid, clickparam, os, display, downchann, appversion,
            devicetype, nettype, coordinate, hserecomkey, hseextend, hseepread, searchengine, keyword,
            chansource, search, platformid, appid
        ] AS fields
    FROM archive
),
tagged AS (
    SELECT origin AS folder, 'before' AS tag FROM filed
    UNION ALL SELECT origin, 'out' FROM filed WHERE home <> origin
    UNION ALL SELECT home, 'in' FROM filed WHERE home <> origin
    UNION ALL SELECT home, if(row_number() OVER (PARTITION BY home, fields) = 1, 'after', 'dropped') FROM filed
)
SELECT
    folder[1] AS days, folder[2] AS hours, folder[3] AS ten_min, count(*) FILTER (tag = 'before') AS rows_before,
    count(*) FILTER (tag = 'out') AS moved_out, count(*) FILTER (tag = 'in') AS moved_in,
    count(*) FILTER (tag = 'dropped') AS dropped, count(*) FILTER (tag = 'after') AS rows_after
FROM tagged
GROUP BY ALL
