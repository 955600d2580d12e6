SELECT *
FROM presence_details
QUALIFY row_number() OVER (
    PARTITION BY dt, userid
    ORDER BY CASE WHEN regexp_full_match(time, '[+-]?[0-9]+') THEN try_cast(time AS BIGINT) END DESC,
        fmanager DESC, phonenumber DESC, fmemberlevel DESC, fphoto DESC, fcostscoreaccountpoints DESC, storeid DESC,
        time DESC, isornot DESC, state DESC, usertyper DESC, fuserlevel DESC, fnickname DESC
) = 1
