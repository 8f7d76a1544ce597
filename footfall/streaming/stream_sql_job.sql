SELECT date_trunc('hour', event_time) AS event_hour, biz_sys, terminal, count(*) AS events,
    count(*) FILTER (event_subject IS NULL OR event_subject = '') AS anonymous_events
FROM streamed
GROUP BY ALL
