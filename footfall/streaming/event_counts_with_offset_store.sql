SELECT event_date, event_theme, event_id, count(*) AS count
FROM streamed
JOIN consumer_offsets USING (topic, partition_id)
WHERE groupid = 'commerce-consumer-group'
    AND record_offset >= coalesce(next_offset, 0)
    AND event_date IS NOT NULL
GROUP BY ALL
