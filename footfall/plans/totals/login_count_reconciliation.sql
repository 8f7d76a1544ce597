SELECT event_date, login_on_num, login_on, sign_up_num, sign_up,
    CASE
        WHEN login_on IS NULL THEN 'only_stored'
        WHEN login_on_num IS NULL THEN 'only_detail'
        WHEN login_on = login_on_num AND sign_up = sign_up_num THEN 'equal'
        ELSE 'different'
    END AS state
FROM stored_login_counts
FULL JOIN (
    SELECT event_date, count(*) FILTER (is_login) AS login_on, count(*) FILTER (is_sign_up) AS sign_up
    FROM history
    GROUP BY event_date
) USING (event_date)
