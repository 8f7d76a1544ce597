SELECT event_date, count(*) AS events, count(topic) AS new_events,
    count(DISTINCT nullif(device_id, '')) AS devices,
    CASE count(topic) WHEN 0 THEN 'kept' WHEN count(*) THEN 'new' ELSE 'restated' END AS state
FROM all_events
WHERE event_date IS NOT NULL
GROUP BY event_date
