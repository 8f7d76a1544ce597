SELECT event_date,
    count(DISTINCT event_subject) AS active_users,
    count(DISTINCT event_subject) FILTER (is_login) AS login_users,
    count(DISTINCT event_subject) FILTER (is_sign_up) AS sign_up_users
FROM streamed
WHERE event_time IS NOT NULL AND event_subject <> ''
GROUP BY ALL
