WITH offered AS (
    SELECT groupid, topic, partition_id, record_offset, record_time, o.groupid IS NULL AS is_unset,
        max(record_offset) OVER (PARTITION BY topic, partition_id) + 1 AS end_offset,
        CASE WHEN is_unset THEN end_offset ELSE coalesce(next_offset, 0) END AS start_offset
    FROM whole_log
    JOIN (SELECT DISTINCT groupid, topic FROM consumer_offsets) USING (topic)
    LEFT JOIN consumer_offsets o USING (groupid, topic, partition_id)
)
SELECT groupid, topic, partition_id, start_offset, end_offset,
    count(*) FILTER (record_offset >= start_offset) AS pending_records,
    min(record_time) FILTER (record_offset >= start_offset) AS oldest_pending_time,
    CASE
        WHEN is_unset THEN 'unset'
        WHEN start_offset > end_offset THEN 'ahead'
        WHEN start_offset < min(record_offset) THEN 'expired'
        WHEN pending_records > 0 THEN 'behind'
        ELSE 'current'
    END AS state
FROM offered
GROUP BY groupid, topic, partition_id, start_offset, end_offset, is_unset
