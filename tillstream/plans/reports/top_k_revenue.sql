SELECT dimension, currency,
       row_number() OVER (PARTITION BY dimension, currency ORDER BY sum(amount) DESC, dimension_value)::INTEGER
           AS revenue_rank,
       dimension_value, sum(amount)::DOUBLE AS total_revenue
FROM (
    SELECT currency, productQuantity, amount,
           unnest(['productCategory', 'productBrand', 'productId', 'customerId', 'paymentMethod']) AS dimension,
           unnest([productCategory, productBrand, productId, customerId, paymentMethod]) AS dimension_value
    FROM stored_sales
)
WHERE amount IS NOT NULL AND dimension_value IS NOT NULL
GROUP BY dimension, currency, dimension_value
QUALIFY revenue_rank <= 10
