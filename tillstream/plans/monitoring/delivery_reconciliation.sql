WITH held AS (
    SELECT topic, decode(key, 'replace') AS message_key, list(("partition", "offset")) AS positions
    FROM topic_messages
    WHERE key IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT topic, message_key, count(error) AS failed,
           list(DISTINCT ("partition", "offset"))
               FILTER (error IS NULL AND "partition" + "offset" IS NOT NULL) AS claimed
    FROM (SELECT DISTINCT * FROM delivery_receipts WHERE message_key IS NOT NULL)
    GROUP BY ALL
)
SELECT *, CASE WHEN missing > 0 THEN 'lost' WHEN messages = 0 THEN 'undelivered' WHEN messages > 1 THEN 'repeated'
               WHEN acknowledged = 0 THEN 'unconfirmed' ELSE 'delivered' END AS status
FROM (
    SELECT topic, message_key, coalesce(len(positions), 0) AS messages, coalesce(failed, 0) AS failures,
           coalesce(len(claimed), 0) AS acknowledged,
           coalesce(len(list_filter(claimed, lambda claim: list_contains(positions, claim) IS NOT TRUE)), 0) AS missing
    FROM held FULL JOIN reported USING (topic, message_key)
)
