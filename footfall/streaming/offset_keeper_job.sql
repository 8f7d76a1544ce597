WITH records AS (
    SELECT topic, partition_id, record_offset, 'SparkKafkaDemo' AS groupid,
        max(record_offset) OVER (PARTITION BY partition_id) + 1 AS end_offset
    FROM text_messages
    WHERE topic = 'test'
),
started AS (
    SELECT r.*, CASE WHEN o.topic IS NULL THEN end_offset ELSE coalesce(o.next_offset, 0) END AS start_offset
    FROM records r
    LEFT JOIN consumer_offsets o USING (topic, partition_id, groupid)
),
saved AS (
    SELECT topic, partition_id, groupid, greatest(start_offset, end_offset) AS next_offset,
        count(*) FILTER (record_offset >= start_offset) AS records_consumed
    FROM started
    WHERE EXISTS (SELECT 1 FROM started WHERE record_offset >= start_offset)
    GROUP BY ALL
)
SELECT * FROM saved
UNION ALL
SELECT topic, partition_id, groupid, next_offset, 0
FROM consumer_offsets ANTI JOIN saved USING (topic, partition_id, groupid)
