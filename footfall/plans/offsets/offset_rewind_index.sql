WITH hours AS (SELECT DISTINCT topic, partition_id, date_trunc('hour', record_time) AS hour_start FROM event_messages),
rewinds AS (
    SELECT topic, partition_id, hour_start, min(record_offset) AS rewind_offset
    FROM hours JOIN event_messages USING (topic, partition_id)
    WHERE record_time >= hour_start
    GROUP BY ALL
)
SELECT topic, partition_id, hour_start, rewind_offset, count(*) AS records_to_replay
FROM rewinds JOIN event_messages USING (topic, partition_id)
WHERE record_offset >= rewind_offset
GROUP BY ALL
