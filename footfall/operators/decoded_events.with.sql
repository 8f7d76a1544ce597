-- Every record with its message, which is null unless the value is a JSON object.
parsed_messages AS (
    SELECT *, CASE WHEN json_type(try_cast(record_value AS JSON)) = 'OBJECT' THEN record_value END AS message
    FROM event_messages
),
-- Every object in a message's data array.
message_objects AS (
    SELECT * EXCLUDE (message)
    FROM (
        SELECT topic, partition_id, record_offset, record_time, message, message ->> '$.type' AS change_type,
            unnest(message -> '$.data[*]') AS element,
            CAST(generate_subscripts(message -> '$.data[*]', 1) - 1 AS INTEGER) AS element_no
        FROM parsed_messages
        WHERE json_type(message, '$.data') = 'ARRAY'
    )
    WHERE json_type(element) = 'OBJECT'
),
message_texts AS (
    SELECT * EXCLUDE (element),
        unnest(json_transform(element, '{
            "id":"VARCHAR", "biz_sys":"VARCHAR", "terminal":"VARCHAR", "net_addr":"VARCHAR",
            "net_addr_spare1":"VARCHAR", "net_addr_spare2":"VARCHAR", "event_theme":"VARCHAR",
            "event_id":"VARCHAR", "event_time":"VARCHAR", "event_subject":"VARCHAR",
            "event_subject_spare1":"VARCHAR", "event_subject_spare2":"VARCHAR",
            "event_target":"VARCHAR", "event_target_spare1":"VARCHAR", "event_target_spare2":"VARCHAR",
            "event_target_spare3":"VARCHAR", "event_target_spare4":"VARCHAR", "extend1":"VARCHAR",
            "extend2":"VARCHAR", "extend3":"VARCHAR", "extend4":"VARCHAR", "extend5":"VARCHAR",
            "create_time":"VARCHAR", "update_time":"VARCHAR", "target_content":"VARCHAR",
            "uuid":"VARCHAR", "user_source":"VARCHAR", "user_location":"VARCHAR", "page_url":"VARCHAR",
            "net_type":"VARCHAR", "phone_model":"VARCHAR", "page_id":"VARCHAR", "app_version":"VARCHAR",
            "extend6":"VARCHAR", "extend7":"VARCHAR", "referrer":"VARCHAR", "user_agent":"VARCHAR",
            "device_id":"VARCHAR", "download_channel":"VARCHAR"
        }'))
    FROM message_objects
),
-- The texts in time fields that are times.
readable_times AS (
    SELECT DISTINCT written, try_cast(rtrim(written, 'Z') AS TIMESTAMP) AS instant
    FROM (SELECT unnest([event_time, create_time, update_time]) AS written FROM message_texts)
    WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?')
        AND written NOT LIKE '0000%'
),
message_rows AS (
    SELECT m.* REPLACE (e.instant AS event_time, c.instant AS create_time, u.instant AS update_time)
    FROM message_texts m
    LEFT JOIN readable_times e ON e.written = m.event_time
    LEFT JOIN readable_times c ON c.written = m.create_time
    LEFT JOIN readable_times u ON u.written = m.update_time
),
-- The inserts, updates and deletes of each id, numbered in the order in which they apply.
feed_changes AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY record_time, topic, partition_id, record_offset, element_no
    ) AS change_no
    FROM message_rows
    WHERE change_type IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL
),
-- The first rows of the messages and the rows of the history, with what they mean.
all_events AS (
    SELECT *, CAST(event_time AS DATE) AS event_date,
        (event_id = 'ztxx_dl' AND extend7 = 'SUCCESS') IS TRUE AS is_login,
        (event_id = 'ztxx_zc'
            AND (event_target_spare1 IN ('SUCCESS', '注册成功') OR event_target_spare2 = 'SUCCESS')
        ) IS TRUE AS is_sign_up
    FROM (SELECT * FROM message_rows WHERE element_no = 0 UNION ALL BY NAME SELECT * FROM event_history)
),
streamed AS (SELECT * FROM all_events WHERE topic IS NOT NULL),
history AS (SELECT * FROM all_events WHERE topic IS NULL)
