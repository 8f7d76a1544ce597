SELECT ['team', 'region', 'college', 'month'][1 + bit_count(grouping(college, region, team))] AS level,
    year_month, college, region, team, count(DISTINCT employee_id) AS employees, count(*) AS line_count
FROM group_rows
WHERE source = 'detail' AND employee_id NOT IN ('', '\N')
GROUP BY year_month, ROLLUP (college, region, team)
