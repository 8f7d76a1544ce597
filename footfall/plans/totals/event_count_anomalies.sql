WITH counts AS (
    SELECT event_date, event_theme, event_id, count(*) AS n FROM history WHERE event_date IS NOT NULL GROUP BY ALL
),
series AS (SELECT event_theme, event_id, map(list(event_date), list(n)) AS by_date FROM counts GROUP BY ALL),
judged AS (
    SELECT event_date, event_theme, event_id, coalesce(by_date[event_date], 0) AS count,
        list_sort([coalesce(by_date[event_date - back], 0) FOR back IN [1, 2, 3, 4, 5, 6, 7]])[4] AS baseline
    FROM (SELECT *, unnest((SELECT list(DISTINCT event_date) FROM counts)) AS event_date FROM series)
)
SELECT *, CASE WHEN count > baseline THEN 'spike' ELSE 'drop' END AS kind
FROM judged
WHERE baseline >= 5 AND (count > 2 * baseline OR 2 * count < baseline)
