-- The life of an id is spelled with the initials of its changes, such as IUUD.
SELECT record_date, count(*) AS ids,
    count(*) FILTER (CAST(is_stored AS INTEGER) + inserts > deletes + 1) AS replayed_ids,
    count(*) FILTER (NOT is_stored AND life NOT LIKE 'I%') AS orphan_ids,
    count(*) FILTER (regexp_matches(life, 'DU+$')) AS revived_ids
FROM (
    SELECT CAST(min(record_time) AS DATE) AS record_date, string_agg(change_type[1], '' ORDER BY change_no) AS life,
        count(*) FILTER (change_type = 'INSERT') AS inserts, count(*) FILTER (change_type = 'DELETE') AS deletes,
        EXISTS (SELECT 1 FROM event_history h WHERE h.id = c.id) AS is_stored
    FROM feed_changes c
    GROUP BY id
)
GROUP BY record_date
