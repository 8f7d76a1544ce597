SELECT record_time AS valid_from,
    lead(record_time) OVER (PARTITION BY id ORDER BY change_no) AS valid_until,
    change_type,
    * EXCLUDE (topic, partition_id, record_offset, record_time, change_type, element_no, change_no)
FROM feed_changes
QUALIFY change_type <> 'DELETE' AND valid_until IS DISTINCT FROM valid_from
