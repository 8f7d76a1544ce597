WITH parts AS (
    SELECT event_date, device_id,
        CASE WHEN contains(referrer, '://') THEN referrer[strpos(referrer, '://') + 3:] END AS after_scheme,
        split_part(page_url, '#', 1) AS address,
        CASE WHEN contains(address, '?') THEN string_split(address[strpos(address, '?') + 1:], '&') END AS pieces
    FROM history
    WHERE event_time IS NOT NULL
)
SELECT event_date,
    translate(string_split_regex(after_scheme, '[/?#:]')[1],
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS referrer_host,
    [piece[14:] FOR piece IN pieces IF starts_with(piece, 'utm_campaign=')][1] AS campaign,
    count(*) AS events, count(DISTINCT nullif(device_id, '')) AS devices
FROM parts
GROUP BY ALL
