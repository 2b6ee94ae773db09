-- Each stored document with its revenue, its time on a UTC clock, and its exact price and amount.
SELECT *,
       productPrice * productQuantity AS revenue,
       transactionDate AT TIME ZONE 'UTC' AS sold_at,
       CASE WHEN abs(productPrice) <= 1e9 THEN try_cast(productPrice::VARCHAR AS DECIMAL(24, 2)) END AS price,
       price * productQuantity AS amount,
       transactionId IS NOT NULL AND _id = max(_id) OVER (PARTITION BY transactionId) AS is_latest
FROM stored_transactions
