SELECT
    days, field, count(*) AS row_count, count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (
        text <> '' AND CASE field
            WHEN 'servertime' THEN server_time IS NULL
            WHEN 'fronttime' THEN client_ms IS NULL
            WHEN 'appid' THEN app IS NULL
            WHEN 'coordinate' THEN lat IS NULL
            WHEN 'platform' THEN platform_code = 0
        END
    ) AS invalid_count,
    max(length(text))::INTEGER AS max_length
FROM archive UNPIVOT INCLUDE NULLS (
    text FOR field IN (
        servertime, fronttime, ip, guid, userid, platform, biztype, logtype, referurl, curpageurl,
        pagelevelid, viewid, viewparam, clickid, clickparam, os, display, downchann, appversion, devicetype,
        nettype, coordinate, hserecomkey, hseextend, hseepread, searchengine, keyword, chansource, search,
        platformid, appid
    )
)
GROUP BY ALL
