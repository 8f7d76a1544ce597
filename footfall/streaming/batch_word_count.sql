SELECT batch_start, word, count(*) AS word_count
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, record_time) AS batch_start,
        unnest(string_split(rtrim(record_value, ' '), ' ')) AS word
    FROM text_messages
    WHERE topic = 'test' AND NOT regexp_full_match(record_value, ' +')
)
GROUP BY ALL
