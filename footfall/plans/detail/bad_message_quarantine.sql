SELECT * EXCLUDE (message),
    CASE
        WHEN record_value IS NULL THEN 'null_value'
        WHEN message IS NULL THEN 'bad_json'
        WHEN json_type(message, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
        WHEN json_array_length(message, '$.data') = 0 THEN 'empty_data'
        WHEN json_type(message, '$.data[0]') <> 'OBJECT' THEN 'bad_element'
    END AS reason
FROM parsed_messages
WHERE reason IS NOT NULL
