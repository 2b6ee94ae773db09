SELECT topic, "partition",
       CASE WHEN key IS NULL THEN 'no_key' WHEN transactionId IS NULL THEN 'no_id'
            WHEN key = encode(transactionId) THEN 'match' ELSE 'mismatch' END AS key_status,
       count(*) AS messages, count(key) FILTER (partitions > 1) AS split_key_messages
FROM (SELECT *, count(DISTINCT "partition") OVER (PARTITION BY topic, key) AS partitions FROM parsed_messages)
GROUP BY ALL
