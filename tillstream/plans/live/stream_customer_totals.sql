SELECT customerId, currency,
       count(*) AS transactions, sum(productQuantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue,
       min(transactionDate) AS first_sale, max(transactionDate) AS last_sale,
       last(productId ORDER BY transactionDate, topic, "partition", "offset") AS last_product
FROM parsed_messages
WHERE customerId IS NOT NULL AND transactionDate IS NOT NULL
GROUP BY ALL
