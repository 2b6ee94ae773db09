WITH counted AS (
    SELECT *, count(productName) OVER (PARTITION BY productId, productName) AS name_votes,
           count(productCategory) OVER (PARTITION BY productId, productCategory) AS category_votes,
           count(productBrand) OVER (PARTITION BY productId, productBrand) AS brand_votes
    FROM stored_transactions
), usual AS (
    SELECT productId, first(productName ORDER BY name_votes DESC, productName) AS productName,
           first(productCategory ORDER BY category_votes DESC, productCategory) AS productCategory,
           first(productBrand ORDER BY brand_votes DESC, productBrand) AS productBrand
    FROM counted
    GROUP BY productId
)
SELECT usual.*, count(*) AS transactions,
       count(*) FILTER (sale.productName <> usual.productName OR sale.productCategory <> usual.productCategory
                        OR sale.productBrand <> usual.productBrand) AS conflicting,
       min(transactionDate) AS first_sold, max(transactionDate) AS last_sold
FROM usual JOIN stored_transactions AS sale USING (productId)
GROUP BY ALL
