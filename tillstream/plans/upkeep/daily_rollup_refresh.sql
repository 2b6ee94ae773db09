SELECT sold_at::DATE AS sale_day, currency, productCategory,
       count(*) AS transactions, sum(productQuantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue,
       count(topic) AS added
FROM (SELECT * FROM stored_sales UNION ALL BY NAME SELECT * FROM parsed_messages)
GROUP BY ALL
