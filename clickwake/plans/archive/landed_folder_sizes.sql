SELECT
    strftime(filed_at, '%Y%m%d') AS days, strftime(filed_at, '%H') AS hours,
    left(strftime(filed_at, '%M'), 1) || '0' AS ten_min, count(*) AS line_count,
    sum(list_sum([strlen(coalesce(field, '\N')) + 1 FOR field IN fields]))::BIGINT AS byte_count
FROM (
    SELECT coalesce(server_time, arrived_at) AS filed_at, [
        servertime, fronttime, ip, guid, userid, platform, biztype, logtype, referurl, curpageurl,
        pagelevelid, viewid, viewparam, clickid, clickparam, os, display, downchann, appversion, devicetype,
        nettype, coordinate, hserecomkey, hseextend, hseepread, searchengine, keyword, chansource, search,
        platformid, appid
    ] AS fields
    FROM topic
)
GROUP BY ALL
