SELECT event_date, count(*) FILTER (is_login) AS login_on, count(*) FILTER (is_sign_up) AS sign_up
FROM history
GROUP BY ALL
