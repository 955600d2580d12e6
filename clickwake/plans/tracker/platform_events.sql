SELECT ip, nettype, devicetype, coordinate, platform, server_time AS servertime
FROM topic
WHERE platform_code = 3
