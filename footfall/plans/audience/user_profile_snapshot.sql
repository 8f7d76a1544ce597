SELECT event_subject, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS events,
    count(DISTINCT event_date) AS active_days,
    count(DISTINCT nullif(device_id, '')) AS devices,
    count(*) FILTER (is_login) AS logins,
    min(event_time) FILTER (is_sign_up) AS signup_time,
    first(event_theme ORDER BY theme_events DESC, event_theme) FILTER (event_theme <> '') AS top_theme,
    first(user_location ORDER BY event_time DESC, user_location) FILTER (user_location <> '') AS last_location
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_subject, event_theme) AS theme_events
    FROM history
    WHERE event_time IS NOT NULL AND event_subject <> ''
)
GROUP BY event_subject
