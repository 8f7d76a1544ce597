WITH arrivals AS (
    SELECT topic, event_time, max(event_time) OVER earlier AS trusted_mark,
        max(least(event_time, batch_start)) OVER earlier AS capped_mark
    FROM (SELECT *, time_bucket(INTERVAL 3 SECOND, record_time) AS batch_start FROM streamed)
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY topic ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 3 SECOND PRECEDING
    )
)
SELECT topic, delay_minutes, count(*) AS events,
    count(*) FILTER (event_time <= capped_mark - to_minutes(delay_minutes)) AS lost_events,
    count(*) FILTER (event_time <= trusted_mark - to_minutes(delay_minutes)) AS lost_if_clocks_trusted,
    lost_events / count(*) AS lost_share
FROM (SELECT *, unnest([1, 10, 60, 360, 1440, 10080]) AS delay_minutes FROM arrivals)
GROUP BY topic, delay_minutes
