whole_log AS (SELECT * FROM event_messages UNION ALL SELECT * FROM text_messages),
group_rows AS (
    SELECT source, file_name, line_no, f[1] AS year_month, f[2] AS college, f[3] AS org_flow_type,
        f[4] AS region, f[5] AS team, f[6] AS group_a, f[7] AS employee_id,
        CAST(len(f) AS INTEGER) AS field_count
    FROM (
        SELECT 'status' AS source, *, string_split(line_text, chr(1)) AS f FROM group_status_lines
        UNION ALL
        SELECT 'detail' AS source, *, string_split(line_text, chr(1)) AS f FROM group_detail_lines
    )
),
-- Who was in which team in which real month.
memberships AS (
    SELECT DISTINCT employee_id, college, region, team, try_strptime(year_month, '%Y%m') AS month_start
    FROM group_rows
    WHERE source = 'detail' AND employee_id NOT IN ('', '\N')
        AND regexp_full_match(year_month, '\d{4}(0[1-9]|1[0-2])') AND year_month NOT LIKE '0000%'
)
