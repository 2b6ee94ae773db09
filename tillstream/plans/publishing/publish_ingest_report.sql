SELECT currency, productCategory,
       count(*) AS transactions, sum(productQuantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue
FROM (
    SELECT *, CASE WHEN abs(productPrice) <= 1e9 THEN try_cast(productPrice::VARCHAR AS DECIMAL(24, 2)) END
              * productQuantity AS amount
    FROM pending_transactions
)
GROUP BY ALL
