SELECT topic, partition_id, record_offset, element_no, change_type,
    * EXCLUDE (topic, partition_id, record_offset, record_time, change_type, element_no)
FROM message_rows
