SELECT grain, currency, date_trunc(grain, sold_at) AT TIME ZONE 'UTC' AS period_start,
       count(*) AS transactions, sum(productQuantity)::BIGINT AS units, sum(amount)::DOUBLE AS total_revenue
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM stored_sales)
GROUP BY ALL
