WITH recount AS (
    SELECT event_date, event_theme, event_id, count(*) AS detail_count
    FROM history
    WHERE event_date IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(s.event_date, r.event_date) AS event_date,
    coalesce(s.event_theme, r.event_theme) AS event_theme,
    coalesce(s.event_id, r.event_id) AS event_id,
    event_count AS stored_count, detail_count,
    coalesce(event_count, 0) - coalesce(detail_count, 0) AS difference,
    CASE
        WHEN detail_count IS NULL THEN 'only_stored'
        WHEN event_count IS NULL THEN 'only_detail'
        WHEN event_count = detail_count THEN 'equal'
        WHEN event_count > detail_count THEN 'over'
        ELSE 'under'
    END AS state
FROM stored_event_counts s
FULL JOIN recount r
    ON s.event_date = r.event_date
    AND s.event_theme IS NOT DISTINCT FROM r.event_theme
    AND s.event_id IS NOT DISTINCT FROM r.event_id
