WITH payments AS (
    SELECT DISTINCT event_subject, event_time, event_target,
        CASE WHEN regexp_full_match(extend3, '\d+(\.\d+)?') THEN try_cast(extend3 AS DECIMAL(38, 12)) END AS price
    FROM event_history
    WHERE event_id = 'order_pay' AND extend7 = 'SUCCESS' AND event_time IS NOT NULL AND event_subject <> ''
),
credited AS (
    SELECT strftime(event_time, '%Y%m') AS year_month, CAST(price AS DOUBLE) AS price, (
        SELECT extend1 FROM event_history c
        WHERE c.event_subject = p.event_subject AND extend1 <> ''
            AND c.event_time BETWEEN p.event_time - INTERVAL 7 DAY AND p.event_time
        ORDER BY c.event_time DESC, extend1
        LIMIT 1
    ) AS employee_id
    FROM payments p
),
parts AS (
    SELECT *, count(*) OVER (PARTITION BY employee_id, year_month) AS teams
    FROM (SELECT DISTINCT employee_id, year_month, college, region, team FROM group_rows WHERE source = 'detail')
)
SELECT year_month, college, region, team, count(DISTINCT parts.employee_id) AS advisers,
    sum(1 / coalesce(teams, 1)) AS orders, sum(coalesce(price, 0) / coalesce(teams, 1)) AS revenue,
    sum(CAST(price IS NULL AS INTEGER) / coalesce(teams, 1)) AS unpriced_orders
FROM credited LEFT JOIN parts USING (employee_id, year_month)
GROUP BY ALL
