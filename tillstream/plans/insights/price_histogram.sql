SELECT currency, productCategory,
       CASE WHEN productPrice < 10 THEN 0 WHEN productPrice > 1000 THEN 100 WHEN productPrice = 1000 THEN 99
            ELSE floor(productPrice)::INTEGER // 10 END AS price_bin,
       count(*) AS transactions,
       sum(count(*)) OVER (PARTITION BY currency, productCategory ORDER BY price_bin)
           / sum(count(*)) OVER (PARTITION BY currency, productCategory) AS cumulative_share
FROM stored_transactions
WHERE NOT isnan(productPrice)
GROUP BY currency, productCategory, price_bin
