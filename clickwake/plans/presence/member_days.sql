SELECT DISTINCT userid, server_time::DATE AS day FROM archive WHERE member IS NOT NULL AND server_time IS NOT NULL
