SELECT topic, ("timestamp" AT TIME ZONE 'UTC')::DATE AS publish_day, count(*) AS messages,
       count(*) FILTER (delay IS NULL) AS undated, count(*) FILTER (delay < 0) AS future_dated,
       count(*) FILTER (delay > 604800) AS over_7_days,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay
FROM (SELECT *, (epoch_us("timestamp") - epoch_us(transactionDate)) / 1e6 AS delay FROM parsed_messages)
GROUP BY ALL
