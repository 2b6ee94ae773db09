SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset
FROM topic_messages
GROUP BY ALL
