WITH latest_stored AS (
    SELECT DISTINCT ON (id) *
    FROM event_history
    WHERE id IS NOT NULL
    ORDER BY update_time DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
),
last_changes AS (
    SELECT DISTINCT ON (id) *
    FROM message_rows
    WHERE id IS NOT NULL AND change_type IN ('INSERT', 'UPDATE', 'DELETE')
    ORDER BY record_time DESC, topic DESC, partition_id DESC, record_offset DESC, element_no DESC
)
SELECT * FROM latest_stored WHERE id NOT IN (SELECT id FROM last_changes)
UNION ALL
SELECT * EXCLUDE (topic, partition_id, record_offset, record_time, change_type, element_no)
FROM last_changes
WHERE change_type <> 'DELETE'
