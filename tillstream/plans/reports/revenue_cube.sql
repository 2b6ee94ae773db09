SELECT currency, grouping(productCategory, productBrand, paymentMethod)::INTEGER AS rolled_up,
       productCategory, productBrand, paymentMethod,
       count(*) AS transactions, sum(productQuantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue
FROM stored_sales
GROUP BY currency, CUBE (productCategory, productBrand, paymentMethod)
