SELECT event_date, event_theme, event_id, CAST(sum(event_count) AS BIGINT) AS count
FROM (
    SELECT event_date, event_theme, event_id, event_count FROM stored_event_counts
    UNION ALL
    SELECT event_date, event_theme, event_id, 1 FROM streamed WHERE event_date IS NOT NULL
)
GROUP BY ALL
