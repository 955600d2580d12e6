WITH timed AS (SELECT side, server_time, fronttime, guid FROM typed_hits WHERE server_time IS NOT NULL),
spans AS (SELECT min(server_time) AS opens, max(server_time) AS closes FROM timed GROUP BY side),
overlap AS (SELECT max(opens) AS opens, min(closes) AS closes FROM spans HAVING count(*) = 2),
identities AS (
    SELECT server_time, bool_or(side = 'topic') AS on_topic, bool_or(side = 'archive') AS archived
    FROM timed JOIN overlap ON server_time BETWEEN opens AND closes
    GROUP BY server_time, fronttime, guid
)
SELECT
    time_bucket(INTERVAL 600 SECOND, server_time) + INTERVAL 600 SECOND AS window_end,
    count(*) FILTER (on_topic AND archived) AS in_both,
    count(*) FILTER (NOT archived) AS topic_only,
    count(*) FILTER (NOT on_topic) AS archive_only
FROM identities
GROUP BY ALL
