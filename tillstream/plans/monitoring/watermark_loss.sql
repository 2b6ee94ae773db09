WITH marked AS (
    SELECT topic, sold_at, max(sold_at) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS high_mark
    FROM parsed_messages
    WHERE sold_at IS NOT NULL
)
SELECT topic, allowance_hours, count(*) AS dated_messages,
       count(*) FILTER (sold_at < high_mark - to_hours(allowance_hours)) AS dropped,
       dropped / dated_messages AS dropped_share
FROM (SELECT *, unnest([1, 6, 24, 72, 168, 336]) AS allowance_hours FROM marked)
GROUP BY topic, allowance_hours
