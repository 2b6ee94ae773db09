-- Each product of each basket, with the number of baskets that hold it and the number of all baskets.
SELECT *, count(*) OVER (PARTITION BY productId) AS held_in, count(DISTINCT basket) OVER () AS all_baskets
FROM (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customerId, sold_at::DATE) AS basket, productId
    FROM stored_sales
    WHERE productQuantity > 0 AND customerId IS NOT NULL AND productId IS NOT NULL AND sold_at IS NOT NULL
)
