WITH expected AS (SELECT list(column_name) AS names FROM (DESCRIBE SELECT * FROM event_history)),
fields AS (
    SELECT record_time, element, names, unnest(list_distinct(json_keys(element) || names)) AS field_name
    FROM (SELECT *, (SELECT names FROM expected) AS names FROM message_objects)
),
judged AS (
    SELECT record_time, field_name,
        CASE
            WHEN NOT list_contains(names, field_name) THEN 'unknown'
            WHEN json_type(element, field_name) IS NULL THEN 'missing'
            WHEN json_type(element, field_name) = 'NULL' THEN NULL
            WHEN json_type(element, field_name) <> 'VARCHAR' THEN 'not_text'
            WHEN field_name IN ('event_time', 'create_time', 'update_time')
                AND (element ->> field_name) NOT IN (SELECT written FROM readable_times WHERE instant IS NOT NULL)
                THEN 'bad_time'
        END AS issue
    FROM fields
)
SELECT CAST(record_time AS DATE) AS record_date, field_name, issue, count(*) AS elements,
    min(record_time) AS first_seen
FROM judged
WHERE issue IS NOT NULL
GROUP BY ALL
