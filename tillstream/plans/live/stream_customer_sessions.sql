WITH marked AS (
    SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY customerId ORDER BY sold_at) + INTERVAL 30 MINUTE AS opens
    FROM parsed_messages
    WHERE customerId IS NOT NULL AND sold_at IS NOT NULL
)
SELECT customerId, min(transactionDate) AS first_sale, max(transactionDate) AS last_sale, count(*) AS transactions,
       sum(productQuantity)::BIGINT AS units
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customerId ORDER BY sold_at) AS session FROM marked)
GROUP BY customerId, session
