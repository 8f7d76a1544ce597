SELECT groupid, whole_log.*
FROM whole_log JOIN consumer_offsets USING (topic, partition_id)
WHERE record_offset >= coalesce(next_offset, 0)
