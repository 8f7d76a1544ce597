SELECT * EXCLUDE (topic, partition_id, record_offset, record_time, change_type, element_no, change_no)
FROM feed_changes
QUALIFY change_no = max(change_no) OVER (PARTITION BY id) AND change_type <> 'DELETE'
