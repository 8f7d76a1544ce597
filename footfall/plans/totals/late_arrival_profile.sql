SELECT event_date, days_late, count(*) AS events,
    CAST(sum(count(*)) OVER (PARTITION BY event_date ORDER BY days_late) AS BIGINT) AS events_so_far,
    events_so_far / sum(count(*)) OVER (PARTITION BY event_date) AS share_so_far
FROM (SELECT event_date, CAST(CAST(record_time AS DATE) - event_date AS INTEGER) AS days_late FROM streamed)
WHERE event_date IS NOT NULL
GROUP BY event_date, days_late
