SELECT topic, "partition", lag("offset") OVER in_order + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - lag("offset") OVER in_order - 1 AS missing,
       lag("timestamp") OVER in_order AS before_time, "timestamp" AS after_time
FROM topic_messages
WINDOW in_order AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing > 0
