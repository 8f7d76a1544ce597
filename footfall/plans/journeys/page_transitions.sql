WITH steps AS (
    SELECT page_id AS from_page, epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time) AS micros,
        CASE WHEN micros <= 1800e6 THEN lead(page_id) OVER in_order END AS to_page
    FROM event_history
    WHERE event_time IS NOT NULL AND device_id <> '' AND page_id <> ''
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time, id NULLS FIRST, page_id)
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
    avg(micros / 1e6) FILTER (to_page IS NOT NULL) AS mean_seconds
FROM steps
GROUP BY from_page, to_page
