WITH failed AS (
    SELECT event_subject, event_time
    FROM streamed
    WHERE event_time IS NOT NULL AND event_subject <> '' AND event_id = 'ztxx_dl' AND NOT is_login
)
SELECT event_subject, alert_time, count(*) AS failures, min(event_time) AS first_failure_time
FROM (SELECT DISTINCT event_subject, event_time AS alert_time FROM failed)
JOIN failed USING (event_subject)
WHERE event_time > alert_time - INTERVAL 10 MINUTE AND event_time <= alert_time
GROUP BY ALL
HAVING count(*) >= 5
