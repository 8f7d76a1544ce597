WITH arrivals AS (
    SELECT *, max(record_time) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS arrival,
        time_bucket(INTERVAL 5 SECOND, arrival) AS batch_start
    FROM text_messages
)
SELECT topic, partition_id, batch_start,
    min(record_offset) AS from_offset, max(record_offset) + 1 AS until_offset, count(*) AS records,
    CAST(sum(count(*)) OVER (PARTITION BY topic, batch_start) AS BIGINT) AS batch_records
FROM arrivals
GROUP BY topic, partition_id, batch_start
