WITH finished AS (
    SELECT * FROM checkpoint_offsets WHERE committed_at IS NOT NULL
), assigned AS (
    SELECT batch_id, octet_length(value) AS bytes, (epoch_us(committed_at) - epoch_us("timestamp")) / 1e6 AS wait
    FROM topic_messages JOIN finished USING (topic, "partition")
    WHERE end_offset > "offset"
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY topic, "partition", "offset")
)
SELECT batch_id, count(wait) AS messages, coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
       list(wait ORDER BY wait)[(count(wait) + 1) // 2] AS median_wait,
       list(wait ORDER BY wait)[(count(wait) * 95 + 99) // 100] AS p95_wait, max(wait) AS max_wait
FROM (SELECT DISTINCT batch_id FROM finished) LEFT JOIN assigned USING (batch_id)
GROUP BY batch_id
