SELECT currency, count(*) AS transactions, count(DISTINCT customerId) AS customers,
       sum(productQuantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue,
       total_revenue / count(amount) AS mean_revenue
FROM stored_sales
GROUP BY currency
