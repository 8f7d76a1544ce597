SELECT event_date, event_theme, event_id,
    count(DISTINCT nullif(uuid, '')) + count(*) FILTER (nullif(uuid, '') IS NULL) AS count,
    count(nullif(uuid, '')) - count(DISTINCT nullif(uuid, '')) AS duplicates
FROM streamed
WHERE event_time IS NOT NULL
GROUP BY ALL
