SELECT dimension, currency, dimension_value,
       count(*) AS transactions, sum(productQuantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue
FROM (
    SELECT currency, productQuantity, amount,
           unnest(['productCategory', 'productBrand', 'productId', 'customerId', 'paymentMethod']) AS dimension,
           unnest([productCategory, productBrand, productId, customerId, paymentMethod]) AS dimension_value
    FROM stored_sales
)
GROUP BY ALL
