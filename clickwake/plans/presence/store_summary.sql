SELECT
    dt, storeid, usertyper, count(*) AS members, sum(isornot)::BIGINT AS in_store,
    count(DISTINCT nullif(fmanager, '')) AS advisors
FROM presence
WHERE side = 'topic'
GROUP BY ALL
