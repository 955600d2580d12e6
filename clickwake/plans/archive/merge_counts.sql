WITH offered AS (SELECT * EXCLUDE (pieces) FROM delivered WHERE pieces = 31),
tagged AS (
    SELECT days, hours, ten_min, 'stored' AS tag FROM tracker_archive
    UNION ALL SELECT days, hours, ten_min, CASE WHEN pieces = 31 THEN 'offered' ELSE 'rejected' END FROM delivered
    UNION ALL SELECT days, hours, ten_min, 'new' FROM (SELECT * FROM offered EXCEPT SELECT * FROM tracker_archive)
)
SELECT
    days, hours, ten_min, count(*) FILTER (tag = 'stored') AS rows_before, count(*) FILTER (tag = 'new') AS inserted,
    count(*) FILTER (tag = 'offered') - inserted AS skipped, count(*) FILTER (tag = 'rejected') AS rejected,
    rows_before + inserted AS rows_after
FROM tagged
GROUP BY days, hours, ten_min
