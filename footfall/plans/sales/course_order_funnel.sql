WITH steps AS (
    SELECT DISTINCT event_subject, event_target, event_id, event_time
    FROM event_history
    WHERE event_time IS NOT NULL AND event_subject <> '' AND event_target <> ''
        AND (event_id <> 'order_pay' OR extend7 = 'SUCCESS')
)
SELECT v.event_target, count(DISTINCT v.event_subject) AS viewed, count(DISTINCT c.event_subject) AS added_to_cart,
    count(DISTINCT o.event_subject) AS ordered, count(DISTINCT p.event_subject) AS paid
FROM steps v
LEFT JOIN steps c ON c.event_id = 'cart_add'
    AND c.event_subject = v.event_subject AND c.event_target = v.event_target AND c.event_time >= v.event_time
LEFT JOIN steps o ON o.event_id = 'order_submit'
    AND o.event_subject = c.event_subject AND o.event_target = c.event_target AND o.event_time >= c.event_time
LEFT JOIN steps p ON p.event_id = 'order_pay'
    AND p.event_subject = o.event_subject AND p.event_target = o.event_target AND p.event_time >= o.event_time
WHERE v.event_id = 'course_view'
GROUP BY v.event_target
