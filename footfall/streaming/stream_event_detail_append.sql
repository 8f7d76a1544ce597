SELECT * EXCLUDE (topic, partition_id, record_offset, record_time, change_type, element_no)
FROM message_rows
WHERE element_no = 0
