SELECT topic, "partition", "offset", "timestamp" AS published_at,
       min(reported_at) FILTER (
           error IS NULL AND reported_at BETWEEN "timestamp" AND "timestamp" + INTERVAL 600 SECOND
       ) AS confirmed_at,
       (epoch_us(confirmed_at) - epoch_us("timestamp")) / 1e6 AS delay_seconds
FROM topic_messages LEFT JOIN delivery_receipts USING (topic, "partition", "offset")
GROUP BY topic, "partition", "offset", "timestamp"
