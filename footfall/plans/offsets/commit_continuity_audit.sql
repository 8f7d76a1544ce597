SELECT commit_id, groupid, topic, partition_id, from_offset, lag(until_offset) OVER in_order AS previous_until,
    CASE
        WHEN from_offset > previous_until THEN 'gap'
        WHEN from_offset = lag(from_offset) OVER in_order AND until_offset = previous_until THEN 'repeat'
        ELSE 'rewind'
    END AS kind,
    abs(from_offset - previous_until) AS offsets
FROM offset_commits
WINDOW in_order AS (PARTITION BY groupid, topic, partition_id ORDER BY commit_id)
QUALIFY from_offset <> previous_until
