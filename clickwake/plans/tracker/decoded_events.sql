SELECT
    partition_id, msg_offset, servertime, coalesce(any_ms, 0) AS fronttime, ip, guid, userid, platform,
    biztype, logtype, referurl, curpageurl, pagelevelid, viewid, viewparam, clickid, clickparam, os, display,
    downchann, appversion, devicetype, nettype, coordinate, hserecomkey, hseextend, hseepread, searchengine,
    keyword, chansource, search, platformid, appid
FROM topic
