SELECT * FROM member_profiles ANTI JOIN profile_updates USING (userid)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, updated_at, removed)
FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY updated_at DESC, update_id DESC) = 1 AND NOT removed
