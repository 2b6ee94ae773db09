SELECT transactionId, customerId, transactionDate, lag(transactionId) OVER same_purchase AS previous_id,
       (epoch_us(transactionDate) - epoch_us(lag(transactionDate) OVER same_purchase)) / 1e6 AS gap_seconds
FROM stored_sales
WHERE is_latest AND productQuantity > 0 AND NOT isnan(productPrice) AND transactionDate IS NOT NULL
  AND customerId IS NOT NULL AND productId IS NOT NULL AND currency IS NOT NULL
WINDOW same_purchase AS (
    PARTITION BY customerId, productId, currency, productPrice, productQuantity ORDER BY transactionDate, transactionId
)
QUALIFY gap_seconds <= 60
