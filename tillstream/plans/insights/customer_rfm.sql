WITH customers AS (
    SELECT currency, customerId, max(transactionDate) AS last_sale, count(*) AS transactions, sum(amount) AS total,
           count(*) OVER (PARTITION BY currency) AS peers
    FROM stored_sales
    WHERE amount IS NOT NULL AND currency IS NOT NULL AND customerId IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY currency, customerId
)
SELECT currency, customerId, last_sale, transactions, total::DOUBLE AS total_revenue,
       (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY last_sale) - 1) // peers)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY transactions) - 1) // peers)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (PARTITION BY currency ORDER BY total) - 1) // peers)::INTEGER AS monetary_score
FROM customers
