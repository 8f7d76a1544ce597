WITH moments AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT device_id, event_time FROM event_history WHERE event_time IS NOT NULL AND device_id <> '')
),
visit_minutes AS (
    SELECT (device_id, visit_no) AS visit, unnest(generate_series(
        date_trunc('minute', min(event_time)), date_trunc('minute', max(event_time)), INTERVAL 1 MINUTE
    )) AS minute_start
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_time) AS visit_no FROM moments)
    GROUP BY device_id, visit_no
)
SELECT date_trunc('hour', minute_start) AS hour_start, count(DISTINCT visit) AS visits, max(open_visits) AS peak_visits,
    first(minute_start ORDER BY open_visits DESC, minute_start) AS peak_minute
FROM (SELECT *, count(*) OVER (PARTITION BY minute_start) AS open_visits FROM visit_minutes)
GROUP BY hour_start
