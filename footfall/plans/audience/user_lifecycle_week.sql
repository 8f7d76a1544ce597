WITH user_weeks AS (
    SELECT DISTINCT event_subject, CAST(date_trunc('week', event_date) AS DATE) AS week_start
    FROM history
    WHERE event_time IS NOT NULL AND event_subject <> ''
),
totals AS (
    SELECT w.week_start, count(*) AS active, count(b.event_subject) AS retained,
        count(*) FILTER (w.week_start = first_week) AS "new"
    FROM user_weeks w
    JOIN (SELECT event_subject, min(week_start) AS first_week FROM user_weeks GROUP BY 1) USING (event_subject)
    LEFT JOIN user_weeks b ON b.event_subject = w.event_subject AND b.week_start = w.week_start - 7
    GROUP BY 1
)
SELECT week_start, coalesce(active, 0) AS active, coalesce("new", 0) AS "new", coalesce(retained, 0) AS retained,
    coalesce(active - "new" - retained, 0) AS returned, coalesce(active_before, 0) - coalesce(retained, 0) AS lapsed
FROM totals
FULL JOIN (SELECT week_start + 7 AS week_start, active AS active_before FROM totals) USING (week_start)
WHERE week_start <= (SELECT max(week_start) FROM totals)
