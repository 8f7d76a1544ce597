WITH requested AS (
    SELECT element ->> '$.event_subject'
    FROM message_objects
    WHERE change_type = 'DELETE' AND json_type(element, '$.event_subject') = 'VARCHAR'
),
own_devices AS (
    SELECT device_id
    FROM event_history
    WHERE event_subject <> '' AND device_id NOT IN ('', '0000000000000000')
    GROUP BY device_id
    HAVING bool_and(event_subject IN (FROM requested))
)
SELECT * FROM event_history
WHERE if(event_subject <> '', event_subject IN (FROM requested), device_id IN (FROM own_devices)) IS NOT TRUE
