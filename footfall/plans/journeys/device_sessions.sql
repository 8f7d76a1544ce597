WITH marked AS (
    SELECT device_id, event_time, event_id, is_login, row_number() OVER in_order AS place,
        event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM history
    WHERE event_time IS NOT NULL AND device_id <> ''
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time, id NULLS FIRST, event_id NULLS FIRST)
)
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
    first(event_id ORDER BY place) AS first_event_id,
    last(event_id ORDER BY place) AS last_event_id,
    count(*) FILTER (is_login) AS logins
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY device_id ORDER BY place) AS session_no FROM marked)
GROUP BY device_id, session_no
