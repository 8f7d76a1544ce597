SELECT college, region, team,
    count(*) FILTER (source = 'status') AS status_lines,
    count(*) FILTER (source = 'detail') AS detail_lines,
    status_lines * greatest(detail_lines, 1) AS left_join_rows,
    CASE WHEN count(DISTINCT source) = 2 THEN 'matched' ELSE 'only_' || min(source) END AS state
FROM group_rows
WHERE field_count >= 5
GROUP BY college, region, team
