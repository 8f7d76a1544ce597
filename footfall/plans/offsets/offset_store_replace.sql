SELECT DISTINCT ON (topic, partition_id, groupid) *
FROM (
    SELECT topic, partition_id, groupid, until_offset AS next_offset, commit_id AS last_commit_id
    FROM offset_commits
    UNION ALL
    SELECT topic, partition_id, groupid, next_offset, NULL FROM consumer_offsets
)
ORDER BY last_commit_id DESC NULLS LAST
