WITH loads AS (
    SELECT topic, "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) AS held, coalesce(sum(octet_length(value)), 0) AS bytes
    FROM topic_messages
    GROUP BY ALL
), hours AS (
    SELECT topic, hour_start, sum(held)::BIGINT AS messages, sum(bytes)::BIGINT AS payload_bytes,
           first("partition" ORDER BY held DESC, "partition") AS busiest_partition, max(held) AS most, count(*) AS busy
    FROM loads
    GROUP BY ALL
), known AS (
    SELECT *, (
        SELECT count(DISTINCT "partition") FROM loads WHERE topic = hours.topic AND hour_start <= hours.hour_start
    ) AS partitions
    FROM hours
)
SELECT topic, hour_start, messages, payload_bytes, partitions, partitions - busy AS idle_partitions,
       busiest_partition, most * partitions / messages AS imbalance
FROM known
