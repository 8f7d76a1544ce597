WITH members AS (
    SELECT event_subject, min(event_date) AS cohort_date
    FROM history
    WHERE is_sign_up AND event_time IS NOT NULL AND event_subject <> ''
    GROUP BY ALL
)
SELECT cohort_date, day_no, count(*) AS cohort_users, count(l.event_date) AS retained_users,
    retained_users / cohort_users AS retention
FROM (SELECT *, CAST(unnest(range(31)) AS INTEGER) AS day_no FROM members) m
LEFT JOIN (SELECT DISTINCT event_subject, event_date FROM history WHERE is_login) l
    ON l.event_subject = m.event_subject AND l.event_date = cohort_date + day_no
GROUP BY cohort_date, day_no
