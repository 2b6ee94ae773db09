WITH usable AS (
    SELECT * FROM stored_sales WHERE productPrice > 0 AND price IS NOT NULL
), quartiles AS (
    SELECT productId, currency, list(price ORDER BY price)[(count(*) + 3) // 4] AS low,
           list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS high
    FROM usable
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT _id, productId, currency, price::DOUBLE AS price, low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile
FROM usable JOIN quartiles USING (productId, currency)
WHERE greatest(low - usable.price, usable.price - high) > 3 * (high - low)
