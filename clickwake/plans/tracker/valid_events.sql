SELECT
    app AS appid, platformid, search, coordinate, devicetype, platform, userid, ip, servertime,
    client_time AS fronttime, guid
FROM topic
WHERE app IS NOT NULL AND client_ms IS NOT NULL
