SELECT s.event_subject, signup_time, count(l.event_time) AS logins, min(l.event_time) AS first_login_time
FROM (
    SELECT DISTINCT event_subject, event_time AS signup_time
    FROM streamed
    WHERE is_sign_up AND event_time IS NOT NULL AND event_subject <> ''
) s
LEFT JOIN (SELECT event_subject, event_time FROM streamed WHERE is_login) l
    ON l.event_subject = s.event_subject AND l.event_time BETWEEN signup_time AND signup_time + INTERVAL 24 HOUR
GROUP BY ALL
