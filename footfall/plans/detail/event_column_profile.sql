WITH cells AS (
    SELECT column_name, cell, count(*) OVER (PARTITION BY column_name, cell) AS frequency
    FROM (SELECT * EXCLUDE (event_time, create_time, update_time) FROM event_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    count(*) - count(cell) AS null_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(DISTINCT cell) AS distinct_values,
    CAST(max(length(cell)) AS INTEGER) AS max_length,
    first(cell ORDER BY frequency DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(frequency) FILTER (cell IS NOT NULL), 0) AS top_rows
FROM cells
GROUP BY column_name
