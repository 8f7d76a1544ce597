WITH spans AS (
    SELECT groupid, topic, partition_id, min(from_offset) AS first_offset, max(until_offset) AS end_offset
    FROM offset_commits
    GROUP BY ALL
),
counted AS (
    SELECT groupid, event_date, event_theme, event_id, (
        SELECT count(*) FROM offset_commits c
        WHERE c.groupid = s.groupid AND c.topic = e.topic AND c.partition_id = e.partition_id
            AND e.record_offset >= c.from_offset AND e.record_offset < c.until_offset
    ) AS countings
    FROM streamed e JOIN spans s USING (topic, partition_id)
    WHERE event_time IS NOT NULL AND record_offset >= first_offset AND record_offset < end_offset
)
SELECT groupid, event_date, event_theme, event_id, count(*) FILTER (countings = 0) AS lost_events,
    CAST(sum(greatest(countings - 1, 0)) AS BIGINT) AS surplus_counts, lost_events - surplus_counts AS correction
FROM counted
WHERE countings <> 1
GROUP BY groupid, event_date, event_theme, event_id
