SELECT CAST(grouping(event_date, biz_sys, terminal, event_theme) AS INTEGER) AS rolled_up,
    event_date, biz_sys, terminal, event_theme,
    count(*) AS events, count(DISTINCT nullif(event_subject, '')) AS users
FROM history
WHERE event_time IS NOT NULL
GROUP BY CUBE (event_date, biz_sys, terminal, event_theme)
HAVING count(*) > 0
