WITH sales AS (
    SELECT transactionId, productId, productName, productCategory, productPrice, productQuantity,
           productBrand, currency, customerId, transactionDate, paymentMethod, revenue
    FROM parsed_messages
)
SELECT DISTINCT * FROM sales WHERE transactionId IS NOT NULL
UNION ALL
SELECT * FROM sales WHERE transactionId IS NULL
