WITH RECURSIVE purchases AS MATERIALIZED (
    SELECT productBrand, lead(productBrand) OVER (PARTITION BY customerId ORDER BY transactionDate, _id) AS next_brand
    FROM stored_transactions
    WHERE productQuantity > 0 AND customerId IS NOT NULL AND productBrand IS NOT NULL AND transactionDate IS NOT NULL
), brands AS MATERIALIZED (
    SELECT productBrand, count(*) / sum(count(*)) OVER () AS current_share,
           avg((next_brand = productBrand)::INTEGER) AS loyalty
    FROM purchases
    GROUP BY productBrand
), rates AS MATERIALIZED (
    SELECT productBrand, next_brand, count(*) / sum(count(*)) OVER (PARTITION BY productBrand) AS rate
    FROM purchases
    WHERE next_brand IS NOT NULL
    GROUP BY productBrand, next_brand
), projected AS (
    SELECT 0 AS step, productBrand, current_share AS share FROM brands
    UNION ALL
    SELECT step + 1, coalesce(next_brand, productBrand), sum(share * coalesce(rate, 1))
    FROM projected LEFT JOIN rates USING (productBrand)
    WHERE step < 20
    GROUP BY ALL
)
SELECT brands.*, coalesce(share, 0) AS projected_share
FROM brands LEFT JOIN (SELECT * FROM projected WHERE step = 20) USING (productBrand)
