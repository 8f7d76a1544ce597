SELECT topic, partition_id, batch_no,
    min(record_offset) AS from_offset, max(record_offset) + 1 AS until_offset, count(*) AS records,
    CAST(coalesce(sum(strlen(record_value)), 0) AS BIGINT) AS value_bytes
FROM (
    SELECT *, (row_number() OVER (PARTITION BY topic, partition_id ORDER BY record_offset) - 1) // 3000 AS batch_no
    FROM event_messages
)
GROUP BY ALL
