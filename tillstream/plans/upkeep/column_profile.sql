WITH fields AS (
    SELECT column_name, column_type FROM (DESCRIBE stored_transactions) WHERE column_name <> '_id'
), as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (
        SELECT * EXCLUDE (_id) REPLACE (if(productPrice = 0, 0, productPrice) AS productPrice,
                                        epoch_us(transactionDate) / 1e6 AS transactionDate)
        FROM stored_transactions
    )
), counts AS (
    SELECT column_name, text, count(*) AS times
    FROM (UNPIVOT as_text ON COLUMNS(*) INTO NAME column_name VALUE text)
    GROUP BY ALL
), typed AS (
    SELECT *, if(column_type = 'VARCHAR', NULL, try_cast(text AS DOUBLE)) AS number
    FROM fields LEFT JOIN counts USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM as_text) AS row_count,
       ((SELECT count(*) FROM as_text) - coalesce(sum(times), 0))::BIGINT AS nulls,
       count(text) AS distinct_values, coalesce(max(times), 0) AS top_count,
       max(length(text)) FILTER (column_type = 'VARCHAR')::INTEGER AS max_length,
       min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM typed
GROUP BY column_name
