WITH RECURSIVE uses AS (
    SELECT DISTINCT nullif(event_subject, '') AS person, nullif(nullif(device_id, ''), '0000000000000000') AS device
    FROM event_history
),
neighbours AS (
    SELECT DISTINCT a.person, b.person AS other FROM uses a JOIN uses b USING (device) WHERE a.person <> b.person
),
reached AS (
    SELECT person, person AS origin FROM uses WHERE person IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (person) WHERE origin < other
),
people AS (SELECT person, min(origin) AS identity_id FROM reached GROUP BY person),
members AS (
    SELECT 'user' AS kind, person AS member_id, identity_id FROM people
    UNION ALL
    SELECT 'device', device, min(identity_id)
    FROM uses LEFT JOIN people USING (person)
    WHERE device IS NOT NULL
    GROUP BY device
)
SELECT *, count(*) FILTER (kind = 'user') OVER together AS users,
    count(*) FILTER (kind = 'device') OVER together AS devices
FROM members
WINDOW together AS (PARTITION BY identity_id, CASE WHEN identity_id IS NULL THEN member_id END)
