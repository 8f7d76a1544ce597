WITH keyed AS (
    SELECT *, CAST(record_time AS DATE) AS record_date,
        count(record_key) OVER (PARTITION BY topic, partition_id, record_date, record_key) AS key_records
    FROM event_messages
)
SELECT topic, partition_id, record_date, count(*) AS records,
    CAST(coalesce(sum(strlen(record_value)), 0) AS BIGINT) AS value_bytes,
    count(DISTINCT record_key) AS distinct_keys,
    first(record_key ORDER BY key_records DESC, record_key) AS top_key,
    max(key_records) AS top_key_records,
    count(*) / sum(count(*)) OVER (PARTITION BY topic, record_date) AS topic_share
FROM keyed
GROUP BY topic, partition_id, record_date
