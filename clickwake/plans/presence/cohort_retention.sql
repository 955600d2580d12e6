WITH online AS (
    SELECT DISTINCT userid, server_time::DATE AS day FROM archive WHERE member IS NOT NULL AND server_time IS NOT NULL
),
cohorts AS (
    SELECT userid, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM online
    GROUP BY userid
)
SELECT
    cohort_day, (day - cohort_day)::INTEGER AS days_later, count(*) AS members, cohort_size,
    members / cohort_size AS rate
FROM online JOIN cohorts USING (userid)
GROUP BY cohort_day, days_later, cohort_size
