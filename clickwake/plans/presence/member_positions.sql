SELECT DISTINCT userid, lat, lng FROM archive WHERE member IS NOT NULL AND located
