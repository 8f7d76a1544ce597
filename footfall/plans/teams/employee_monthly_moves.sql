WITH earlier AS (SELECT * REPLACE (month_start + INTERVAL 1 MONTH AS month_start) FROM memberships),
compared AS (
    SELECT month_start, college, region, team,
        now.team IS NOT NULL AS is_member,
        earlier.team IS NOT NULL AS was_member,
        (month_start, employee_id) IN (SELECT (month_start, employee_id) FROM memberships) AS is_employed,
        (month_start, employee_id) IN (SELECT (month_start, employee_id) FROM earlier) AS was_employed
    FROM memberships now FULL JOIN earlier USING (month_start, employee_id, college, region, team)
)
SELECT strftime(month_start, '%Y%m') AS year_month, college, region, team,
    count(*) FILTER (is_member AND was_member) AS stayed,
    count(*) FILTER (NOT was_member AND was_employed) AS moved_in,
    count(*) FILTER (NOT was_member AND NOT was_employed) AS joined,
    count(*) FILTER (NOT is_member AND is_employed) AS moved_out,
    count(*) FILTER (NOT is_member AND NOT is_employed) AS departed
FROM compared
WHERE month_start IN (SELECT month_start FROM memberships INTERSECT SELECT month_start FROM earlier)
GROUP BY ALL
