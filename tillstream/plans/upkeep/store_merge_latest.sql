WITH changes AS (
    SELECT *, if(value IS NULL, decode(key, 'replace'), transactionId) AS target
    FROM parsed_messages
    WHERE target IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY ("timestamp", topic, "partition", "offset") DESC) = 1
), merged AS (
    SELECT *, 'kept' AS origin
    FROM stored_sales
    WHERE is_latest AND transactionId NOT IN (SELECT target FROM changes)
    UNION ALL BY NAME
    SELECT *, if(target IN (SELECT transactionId FROM stored_sales), 'updated', 'inserted') AS origin
    FROM changes
    WHERE value IS NOT NULL
)
SELECT transactionId, productId, productName, productCategory, productPrice, productQuantity,
       productBrand, currency, customerId, transactionDate, paymentMethod, revenue, origin
FROM merged
