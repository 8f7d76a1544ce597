WITH login_dates AS (
    SELECT DISTINCT event_subject, event_date FROM history
    WHERE is_login AND event_time IS NOT NULL AND event_subject <> ''
),
runs AS (
    SELECT a.event_subject, a.event_date AS first_date, min(z.event_date) AS last_date,
        last_date - first_date + 1 AS run_days
    FROM (SELECT * FROM login_dates EXCEPT SELECT event_subject, event_date + 1 FROM login_dates) a
    JOIN (SELECT * FROM login_dates EXCEPT SELECT event_subject, event_date - 1 FROM login_dates) z
        ON z.event_subject = a.event_subject AND z.event_date >= a.event_date
    GROUP BY 1, 2
)
SELECT event_subject, CAST(sum(run_days) AS BIGINT) AS login_days, max(run_days) AS longest_streak,
    first(first_date ORDER BY run_days DESC, first_date) AS longest_from,
    last(run_days ORDER BY last_date) AS latest_streak, max(last_date) AS last_login_date
FROM runs
GROUP BY event_subject
