SELECT device_id, count(*) OVER device AS events, min(event_time) OVER device AS first_time,
    event_time AS last_time, event_id, event_subject, app_version, net_addr
FROM streamed
WHERE event_time IS NOT NULL AND device_id <> ''
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (device ORDER BY event_time DESC, topic DESC, partition_id DESC, record_offset DESC) = 1
