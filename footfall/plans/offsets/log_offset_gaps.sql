SELECT topic, partition_id, lag(record_offset) OVER in_order + 1 AS gap_from, record_offset AS gap_until,
    gap_until - gap_from AS missing_offsets,
    lag(record_time) OVER in_order AS time_before, record_time AS time_after
FROM whole_log
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_offsets > 0
