SELECT s.device_id, signup_time,
    first(user_source ORDER BY event_time, user_source) AS first_source,
    first(user_source ORDER BY event_time DESC, user_source) AS last_source,
    max(event_time) AS last_touch_time, count(event_time) AS touches
FROM (
    SELECT DISTINCT device_id, event_time AS signup_time
    FROM history
    WHERE is_sign_up AND event_time IS NOT NULL AND device_id <> ''
) s
LEFT JOIN (SELECT device_id, event_time, user_source FROM event_history WHERE user_source <> '') t
    ON t.device_id = s.device_id AND event_time BETWEEN signup_time - INTERVAL 7 DAY AND signup_time
GROUP BY s.device_id, signup_time
