SELECT event_date,
    CAST(sum(login_on_num) AS BIGINT) AS login_on_num,
    CAST(sum(sign_up_num) AS BIGINT) AS sign_up_num
FROM (
    SELECT event_date, login_on_num, sign_up_num FROM stored_login_counts
    UNION ALL
    SELECT event_date, CAST(is_login AS BIGINT), CAST(is_sign_up AS BIGINT) FROM streamed
)
GROUP BY ALL
