SELECT
    appid, slack_ms, count(*) AS events,
    count(*) FILTER (late_ms >= slack_ms) AS late_events,
    count(DISTINCT end_ms) FILTER (late_ms >= slack_ms) AS windows_hit,
    late_events / count(*) AS late_share
FROM (SELECT *, unnest([0, 3500, 20000, 60000, 300000, 3600000])::BIGINT AS slack_ms FROM lateness)
GROUP BY appid, slack_ms
