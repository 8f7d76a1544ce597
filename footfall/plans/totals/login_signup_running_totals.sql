SELECT *,
    CAST(sum(login_on) OVER last_week AS BIGINT) AS login_on_7d,
    CAST(sum(sign_up) OVER last_week AS BIGINT) AS sign_up_7d,
    CAST(sum(login_on) OVER so_far AS BIGINT) AS login_on_total,
    CAST(sum(sign_up) OVER so_far AS BIGINT) AS sign_up_total
FROM (
    SELECT download_channel, event_date,
        count(*) FILTER (is_login) AS login_on, count(*) FILTER (is_sign_up) AS sign_up
    FROM history
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY download_channel ORDER BY event_date),
    last_week AS (PARTITION BY download_channel ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
