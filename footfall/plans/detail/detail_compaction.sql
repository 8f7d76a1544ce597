WITH kept AS (
    SELECT DISTINCT ON (uuid) *
    FROM event_history
    WHERE uuid <> ''
    ORDER BY update_time DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
SELECT *, CAST(event_time AS DATE) AS event_date,
    (SELECT count(*) FROM event_history h WHERE h.uuid = kept.uuid) AS copies
FROM kept
UNION ALL
SELECT *, CAST(event_time AS DATE), count(*) FROM event_history WHERE coalesce(uuid, '') = '' GROUP BY ALL
