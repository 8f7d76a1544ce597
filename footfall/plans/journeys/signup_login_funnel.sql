WITH first_week AS (
    SELECT *, min(event_time) OVER (PARTITION BY device_id) AS first_time
    FROM history
    WHERE event_time IS NOT NULL AND device_id <> ''
    QUALIFY event_time <= first_time + INTERVAL 7 DAY
),
devices AS (
    SELECT first_time, bool_or(event_id = 'ztxx_zc') AS attempted, bool_or(is_sign_up) AS signed_up,
        max(event_time) FILTER (is_login) >= min(event_time) FILTER (is_sign_up) AS logged_in
    FROM first_week
    GROUP BY device_id, first_time
)
SELECT CAST(first_time AS DATE) AS first_date, count(*) AS devices, count(*) FILTER (attempted) AS attempted,
    count(*) FILTER (signed_up) AS signed_up, count(*) FILTER (logged_in) AS logged_in
FROM devices
GROUP BY ALL
