SELECT CAST(event_time AS DATE) AS event_date, event_theme, event_id,
    count(*) FILTER (NOT is_live) AS counted, count(*) FILTER (is_live) AS live_rows, counted - live_rows AS overcount
FROM (
    SELECT event_time, event_theme, event_id, false AS is_live FROM streamed
    UNION ALL
    SELECT event_time, event_theme, event_id, true FROM feed_changes
    QUALIFY change_no = max(change_no) OVER (PARTITION BY id) AND change_type <> 'DELETE'
)
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
