WITH
firsts AS (FROM memberships EXCEPT SELECT * REPLACE (month_start + INTERVAL 1 MONTH AS month_start) FROM memberships),
lasts AS (FROM memberships EXCEPT SELECT * REPLACE (month_start - INTERVAL 1 MONTH AS month_start) FROM memberships)
SELECT employee_id, college, region, team,
    strftime(f.month_start, '%Y%m') AS first_month,
    strftime(min(l.month_start), '%Y%m') AS last_month,
    CAST(date_diff('month', f.month_start, min(l.month_start)) + 1 AS INTEGER) AS months,
    min(l.month_start) = (SELECT max(month_start) FROM memberships) AS is_current
FROM firsts f JOIN lasts l USING (employee_id, college, region, team)
WHERE l.month_start >= f.month_start
GROUP BY employee_id, college, region, team, f.month_start
