SELECT event_date, count(*) AS detail_rows,
    count(DISTINCT [event_theme, event_id]) FILTER (event_time IS NOT NULL) AS count_keys,
    count(event_time) AS counted_events,
    count(*) FILTER (is_login) AS login_on_num,
    count(*) FILTER (is_sign_up) AS sign_up_num
FROM streamed
GROUP BY event_date
