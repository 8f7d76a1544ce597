WITH consumers AS (
    SELECT groupid, topic, partition_id, min(from_offset) AS lowest, max(until_offset) AS highest
    FROM offset_commits
    GROUP BY ALL
),
records AS (
    SELECT groupid, topic, partition_id, record_offset >= lowest AND record_offset < highest AS is_inside,
        (
            SELECT count(*)
            FROM offset_commits c
            WHERE c.groupid = g.groupid AND c.topic = g.topic AND c.partition_id = g.partition_id
                AND record_offset >= c.from_offset AND record_offset < c.until_offset
        ) AS deliveries
    FROM consumers g LEFT JOIN whole_log USING (topic, partition_id)
)
SELECT groupid, topic, partition_id,
    count(*) FILTER (deliveries = 1) AS delivered_once,
    count(*) FILTER (deliveries > 1) AS delivered_again,
    count(*) FILTER (deliveries = 0 AND is_inside) AS lost,
    count(*) FILTER (NOT is_inside) AS outside,
    max(deliveries) AS max_deliveries
FROM records
GROUP BY ALL
