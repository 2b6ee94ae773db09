WITH history AS (
    SELECT productId, currency, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual
    FROM stored_sales
    WHERE productPrice > 0 AND price IS NOT NULL
    GROUP BY ALL
)
SELECT topic, "partition", "offset", transactionId, asked::DOUBLE AS price, usual::DOUBLE AS usual_price,
       CASE WHEN asked IS NULL THEN 'no_price' WHEN usual IS NULL THEN 'no_history' WHEN asked < usual * 0.5 THEN 'low'
            WHEN asked > usual * 2 THEN 'high' ELSE 'usual' END AS verdict
FROM (SELECT *, if(productPrice > 0, price, NULL) AS asked FROM parsed_messages)
LEFT JOIN history USING (productId, currency)
