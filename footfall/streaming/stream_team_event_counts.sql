SELECT event_date, college, region, team, count(*) AS events
FROM history
LEFT JOIN (SELECT DISTINCT employee_id, year_month, college, region, team FROM group_rows WHERE source = 'detail')
    ON employee_id = extend1 AND year_month = strftime(event_time, '%Y%m')
WHERE event_time IS NOT NULL AND extend1 <> ''
GROUP BY ALL
