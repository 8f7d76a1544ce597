SELECT event_date, event_theme, event_id, count(*) AS count
FROM history
WHERE event_date IS NOT NULL
GROUP BY ALL
