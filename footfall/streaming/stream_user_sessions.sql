WITH marked AS (
    SELECT event_subject, event_time,
        event_time > lag(event_time) OVER (PARTITION BY event_subject ORDER BY event_time) + INTERVAL 30 MINUTE
            AS after_pause
    FROM streamed
    WHERE event_time IS NOT NULL AND event_subject <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY event_subject ORDER BY event_time) AS session_no
    FROM marked
)
SELECT event_subject, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM numbered
GROUP BY event_subject, session_no
