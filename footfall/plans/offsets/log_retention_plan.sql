SELECT topic, partition_id, keep_from, slowest_group, count(*) AS records,
    CAST(coalesce(sum(strlen(record_value)), 0) AS BIGINT) AS value_bytes,
    count(*) FILTER (record_offset < keep_from) AS releasable_records,
    CAST(coalesce(sum(strlen(record_value)) FILTER (record_offset < keep_from), 0) AS BIGINT) AS releasable_bytes
FROM whole_log
LEFT JOIN (
    SELECT DISTINCT ON (topic, partition_id)
        topic, partition_id, coalesce(next_offset, 0) AS keep_from, groupid AS slowest_group
    FROM consumer_offsets
    ORDER BY keep_from, slowest_group
) USING (topic, partition_id)
GROUP BY ALL
