SELECT year_month, college, region, team, group_a, list_min(leader_ids) AS leader_id,
    coalesce(len(member_ids), 0) AS members,
    CASE
        WHEN leader_ids IS NULL THEN 'no_leader'
        WHEN member_ids IS NULL THEN 'no_members'
        WHEN len(leader_ids) > 1 THEN 'several_leaders'
        WHEN NOT list_has_any(leader_ids, member_ids) THEN 'outside_leader'
        ELSE 'consistent'
    END AS state
FROM (
    SELECT year_month, college, region, team, group_a,
        list(DISTINCT employee_id) FILTER (source = 'status') AS leader_ids,
        list(DISTINCT employee_id) FILTER (source = 'detail') AS member_ids
    FROM group_rows
    WHERE employee_id NOT IN ('', '\N')
    GROUP BY ALL
)
