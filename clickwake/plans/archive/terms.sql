-- The delivered lines, cut into fields.
delivered AS (
    SELECT
        len(p) AS pieces,
        p[1] AS servertime, p[2] AS fronttime, p[3] AS ip, p[4] AS guid, p[5] AS userid, p[6] AS platform,
        p[7] AS biztype, p[8] AS logtype, p[9] AS referurl, p[10] AS curpageurl, p[11] AS pagelevelid,
        p[12] AS viewid, p[13] AS viewparam, p[14] AS clickid, p[15] AS clickparam, p[16] AS os,
        p[17] AS display, p[18] AS downchann, p[19] AS appversion, p[20] AS devicetype, p[21] AS nettype,
        p[22] AS coordinate, p[23] AS hserecomkey, p[24] AS hseextend, p[25] AS hseepread,
        p[26] AS searchengine, p[27] AS keyword, p[28] AS chansource, p[29] AS search, p[30] AS platformid,
        p[31] AS appid, days, hours, ten_min
    FROM (SELECT *, [nullif(piece, '\N') FOR piece IN string_split(line, chr(9))] AS p FROM archive_lines)
)
