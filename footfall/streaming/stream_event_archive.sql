SELECT * EXCLUDE (topic, partition_id, record_offset, record_time, change_type, element_no, is_login, is_sign_up)
FROM streamed
