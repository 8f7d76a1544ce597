SELECT event_date, event_theme,
    CAST(row_number() OVER (theme_day ORDER BY count(*) DESC, event_target) AS INTEGER) AS place,
    event_target, count(*) AS events, count(DISTINCT nullif(device_id, '')) AS devices,
    count(*) / sum(count(*)) OVER theme_day AS share
FROM history
WHERE event_time IS NOT NULL AND event_target <> ''
GROUP BY event_date, event_theme, event_target
WINDOW theme_day AS (PARTITION BY event_date, event_theme)
QUALIFY place <= 10
