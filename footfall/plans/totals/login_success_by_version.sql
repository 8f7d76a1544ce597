WITH attempts AS (SELECT terminal, app_version, event_subject, is_login FROM history WHERE event_id = 'ztxx_dl')
SELECT terminal, app_version, count(*) AS attempts, count(*) FILTER (is_login) AS successes,
    avg(CAST(is_login AS INTEGER)) AS success_rate,
    count(DISTINCT nullif(event_subject, '')) FILTER (NOT is_login) AS failed_users,
    (
        SELECT avg(CAST(o.is_login AS INTEGER))
        FROM attempts o
        WHERE o.terminal IS NOT DISTINCT FROM a.terminal AND o.app_version IS DISTINCT FROM a.app_version
    ) AS other_versions_rate
FROM attempts a
GROUP BY terminal, app_version
