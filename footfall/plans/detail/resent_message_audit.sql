SELECT topic, CAST(first_time AS DATE) AS record_date, count(*) AS messages,
    count(*) FILTER (copies > 1) AS resent_messages,
    CAST(sum(copies - 1) AS BIGINT) AS extra_records,
    CAST(sum((copies - 1) * strlen(record_value)) AS BIGINT) AS extra_bytes,
    max(epoch_us(last_time) - epoch_us(first_time)) / 1e6 AS longest_resend_seconds
FROM (
    SELECT topic, record_value, count(*) AS copies, min(record_time) AS first_time, max(record_time) AS last_time
    FROM event_messages
    WHERE record_value <> ''
    GROUP BY ALL
)
GROUP BY ALL
