SELECT
    dt, a.userid, slot_end, update_id, coalesce(NOT removed, p.userid IS NOT NULL) AS has_profile,
    CASE WHEN NOT has_profile THEN '0000' WHEN update_id IS NULL THEN p.storeid ELSE u.storeid END AS storeid,
    CASE WHEN NOT has_profile THEN '-99999' WHEN update_id IS NULL THEN p.fsbabyage ELSE u.fsbabyage END AS fsbabyage,
    CASE WHEN NOT has_profile THEN NULL WHEN update_id IS NULL THEN p.fmanager ELSE u.fmanager END AS fmanager
FROM accepted a
LEFT JOIN member_profiles p ON p.userid = a.userid
LEFT JOIN profile_updates u ON u.userid = a.userid AND epoch_us(updated_at) <= epoch_us(arrived_at)
WHERE side = 'topic'
QUALIFY row_number() OVER (PARTITION BY dt, a.userid, slot_end ORDER BY updated_at DESC, update_id DESC) = 1
