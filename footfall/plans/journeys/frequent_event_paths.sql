WITH steps AS (
    SELECT DISTINCT (event_subject, event_date) AS journey, event_id, event_time
    FROM history
    WHERE event_time IS NOT NULL AND event_subject <> '' AND event_id <> ''
),
kinds AS (SELECT journey, event_id, min(event_time) AS earliest, max(event_time) AS latest FROM steps GROUP BY ALL),
pairs AS (
    SELECT journey, a.event_id AS first_event, b.event_id AS second_event, min(b.event_time) AS completed
    FROM kinds a JOIN steps b USING (journey)
    WHERE b.event_time > a.earliest
    GROUP BY ALL
)
SELECT first_event, second_event, third_event, count(*) AS journeys,
    count(*) / (SELECT count(DISTINCT journey) FROM steps) AS support
FROM (
    SELECT first_event, second_event, event_id AS third_event
    FROM pairs JOIN kinds USING (journey)
    WHERE latest > completed
    UNION ALL
    SELECT first_event, second_event, NULL FROM pairs
)
GROUP BY first_event, second_event, third_event
HAVING 100 * count(*) >= (SELECT count(DISTINCT journey) FROM steps)
