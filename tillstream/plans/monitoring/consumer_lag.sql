WITH committed AS (
    SELECT topic, "partition", arg_max(end_offset, batch_id) FILTER (committed_at IS NOT NULL) AS committed_offset
    FROM checkpoint_offsets
    GROUP BY ALL
), compared AS (
    SELECT *, "offset" >= coalesce(committed_offset, "offset") AS unread
    FROM committed FULL JOIN topic_messages USING (topic, "partition")
)
SELECT topic, "partition", committed_offset, max("offset") + 1 AS next_offset,
       count(*) FILTER (unread) AS unread_messages,
       coalesce(sum(octet_length(value)) FILTER (unread), 0)::BIGINT AS unread_bytes,
       min("timestamp") FILTER (unread) AS oldest_unread
FROM compared
GROUP BY ALL
