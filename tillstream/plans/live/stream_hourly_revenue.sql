SELECT date_trunc('hour', sold_at) AT TIME ZONE 'UTC' AS hour_start, currency, productCategory,
       count(*) AS transactions, sum(productQuantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue
FROM parsed_messages
WHERE sold_at IS NOT NULL
GROUP BY ALL
