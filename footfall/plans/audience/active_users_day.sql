WITH days AS (
    SELECT DISTINCT event_subject, event_date AS active_date,
        min(event_date) OVER (PARTITION BY event_subject) AS first_date
    FROM history
    WHERE event_time IS NOT NULL AND event_subject <> ''
)
SELECT event_date,
    (SELECT count(*) FROM days WHERE active_date = event_date) AS users_1d,
    (SELECT count(DISTINCT event_subject) FROM days WHERE event_date - active_date BETWEEN 0 AND 6) AS users_7d,
    (SELECT count(DISTINCT event_subject) FROM days WHERE event_date - active_date BETWEEN 0 AND 29) AS users_30d,
    (SELECT count(DISTINCT event_subject) FROM days WHERE first_date = event_date) AS new_users
FROM (SELECT DISTINCT active_date AS event_date FROM days)
